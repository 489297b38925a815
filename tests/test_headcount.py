"""Event headcounts against a plain count over everyone's latest answer. Records here are made up."""

from __future__ import annotations

import json
import random

from rsvplens.operators import headcount as H
from rsvplens.operators import messages as M
from rsvplens.plans import streams
from rsvplens.schema import ENVELOPE
from rsvplens.sources.messages import TopicSource, read_messages
from rsvplens.streaming import change_log, headcount
from rsvplens.streaming.runner import run_to_end

from . import brute
from .conftest import data_dir


def expected(documents, messages):
    events = {}
    for doc in brute.winning_answers(documents, messages).values():
        event = brute.typed_leaf(doc, "event.eventID", "string")
        if event is not None:
            coming = brute.typed_leaf(doc, "response", "string") == "yes"
            events.setdefault(event, []).append((brute.typed_leaf(doc, "event.time", "long"), coming,
                                                 (brute.typed_leaf(doc, "guests", "long") or 0) if coming else 0))
    out = set()
    for event, rows in events.items():
        coming, guests = sum(r[1] for r in rows), sum(r[2] for r in rows)
        out.add((event, max((r[0] for r in rows if r[0] is not None), default=None), len(rows), coming, guests, coming + guests))
    return out


def test_whole_tables(spark):
    for scale in ("odd", "sf0.001"):
        folder = data_dir(scale)
        documents = [tuple(r) for r in spark.read.parquet(f"{folder}/rsvp_archive.parquet").collect()]
        messages = spark.read.parquet(f"{folder}/rsvp_messages.parquet").where("topic = 'rsvp.live'").select("partition", "offset", "value")
        want = expected(documents, [(p, o, None if v is None else bytes(v)) for p, o, v in messages.collect()])
        assert {tuple(r) for r in streams.event_headcount(spark, folder).collect()} == want


def test_later_answers_correct_the_counts_in_any_order(spark, workdir, monkeypatch):
    monkeypatch.setattr(change_log, "FOLD_EVERY", 2)
    rng, rows = random.Random(4), []
    for offset in range(120):
        record = {"rsvp_id": rng.randrange(25), "m_time": rng.randrange(50), "response": rng.choice(["yes", "no", "YES", None]),
                  "guests": rng.choice([None, 0, 2]), "event": {"eventID": rng.choice(["a", "b", "A", None]), "time": rng.choice([None, 5, 2**60 + 1])}}
        rows.append((None, json.dumps(record).encode(), "rsvp.live", 0, offset, None, 0))
    want = expected([], [(r[3], r[4], r[1]) for r in rows])
    for k in range(2):
        rng.shuffle(rows)
        inbox, out = f"{workdir}/inbox{k}", f"{workdir}/out{k}"
        for i in range(0, 120, 40):  # a part at a time, each after a restart; the last part is sent twice
            for _ in range(1 + (i == 80)):
                spark.createDataFrame(rows[i:i + 40], ENVELOPE).coalesce(1).write.mode("append").parquet(inbox)
                live = H.answers(M.parse_rsvp_records(read_messages(spark, TopicSource("files", inbox))), live=True)
                run_to_end(headcount.start_headcount(live, out, None))
        assert {tuple(r) for r in headcount.current_headcounts(spark, out).collect()} == want


def test_many_answers_share_a_state(spark, workdir, monkeypatch):
    monkeypatch.setattr(H, "STATE_SHARES", 2)
    rows = [(None, json.dumps({"rsvp_id": i % 30, "m_time": i, "response": "yes", "event": {"eventID": str(i % 7)}}).encode(), "rsvp.live", 0, i, None, 0)
            for i in range(60)]
    for part in (rows[:40], rows[40:]):
        spark.createDataFrame(part, ENVELOPE).write.mode("append").parquet(f"{workdir}/inbox")
        live = H.answers(M.parse_rsvp_records(read_messages(spark, TopicSource("files", f"{workdir}/inbox"))), live=True)
        run_to_end(headcount.start_headcount(live, f"{workdir}/out", None))
    found = {tuple(r) for r in headcount.current_headcounts(spark, f"{workdir}/out").collect()}
    assert found == expected([], [(r[3], r[4], r[1]) for r in rows])
