"""How many people to expect at each event, kept current while answers arrive.

Everyone's latest answer is kept as streaming state, many rsvp_ids to a state. When a record beats it,
the old answer is taken back from its event and the new one added to its own, so the counts
only ever change by what arrived. These changes are sums, so they can be added in any order.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .messages import emit_where

# The state function runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ["answers", "coming", "guests"]
# The rsvp_ids are dealt to so many states. Each state costs a call, whatever it holds, and is written
# whole when one of its answers changes.
STATE_SHARES = 32_768
CHANGE_SCHEMA = "event_id string, event_time long, answers long, coming long, guests long"


def answers(records: DataFrame, live: bool) -> DataFrame:
    """Archived documents (with _id) or live messages (with partition, offset and corrupt), read
    as typed records, as answers: rsvp_id, and as JSON text how the answer ranks among those
    of its rsvp_id and what it says. Records without rsvp_id or m_time take no part."""
    known = F.col("rsvp_id").isNotNull() & F.col("m_time").isNotNull()
    coming = F.coalesce(F.col("response") == "yes", F.lit(False))
    place = F.array("partition", "offset").cast("array<long>") if live else F.array().cast("array<long>")
    # One column instead of many: each costs time for every one of the many states.
    answer = F.to_json(F.struct("m_time", F.lit(live).alias("live"), place.alias("place"), (F.lit("") if live else F.col("_id")).alias("_id"),
                                F.col("event.eventID").alias("event_id"), F.col("event.time").alias("event_time"),
                                coming.cast("int").alias("coming"), F.when(coming, F.coalesce("guests", F.lit(0))).otherwise(0).alias("guests")),
                       {"ignoreNullFields": "false"})
    return emit_where(records, known & ~F.col("corrupt") if live else known, ["rsvp_id", answer.alias("answer")])


def _rank(answer: dict) -> tuple:
    return answer["m_time"], answer["live"], answer["place"], answer["_id"]


def _changes(key, frames, state):
    """State function of one share of the rsvp_ids: keeps their winning answers and yields what changes."""
    best, before = json.loads(state.get[0]) if state.exists else {}, {}
    for frame in frames:
        for rsvp, text in zip(map(str, frame["rsvp_id"].tolist()), frame["answer"]):
            answer, held = json.loads(text), best.get(rsvp)
            if held is None or _rank(answer) > _rank(held):
                before.setdefault(rsvp, held)
                best[rsvp] = answer
    if before:
        state.update((json.dumps(best),))
        said = [(n, a) for rsvp, old in before.items() for n, a in ((-1, old), (1, best[rsvp])) if a is not None and a["event_id"] is not None]
        yield pd.DataFrame({"change": [json.dumps({"event_id": a["event_id"], "event_time": a["event_time"], "answers": n,
                                                   "coming": n * a["coming"], "guests": n * a["guests"]}) for n, a in said]}, dtype=object)


def answer_changes(stream: DataFrame) -> DataFrame:
    """What a stream of `answers` adds to events and takes back from them."""
    shares = stream.withColumn("share", F.pmod(F.hash("rsvp_id"), F.lit(STATE_SHARES)))
    changes = shares.groupBy("share").applyInPandasWithState(_changes, "change string", "answers string", "append", "NoTimeout")
    return changes.select(F.from_json("change", CHANGE_SCHEMA).alias("c")).select("c.*")


def add_up(changes: DataFrame) -> DataFrame:
    """Changes of the same event and time added up; those that cancel out are dropped."""
    return changes.groupBy("event_id", "event_time").agg(*(F.sum(c).alias(c) for c in COUNTS)).where("answers != 0 or coming != 0 or guests != 0")


def headcounts(changes: DataFrame) -> DataFrame:
    """One row per event that anyone has answered: its latest time, answers, coming, guests and
    the people expected."""
    return add_up(changes).where("answers > 0").groupBy("event_id").agg(
        F.max("event_time").alias("event_time"), *(F.sum(c).alias(c) for c in COUNTS)).withColumn(
        "expected", F.col("coming") + F.col("guests"))
