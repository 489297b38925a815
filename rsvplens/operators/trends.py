"""Which group topics draw more of the yes answers than in the week before.

Every (answer, day, topic) is counted when it is first seen, so copies and late arrivals
need no recount: counts per day and topic only grow by what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import STRICT_JSON, allow_repeated_keys
from .messages import emit_where

DAY_MS = 86_400_000
# Milliseconds from 1970 to the end of the year 9999.
LAST_MS = 253_402_300_800_000 - 1
ANSWER_SCHEMA = "group struct<group_topics: variant>, m_time long, response string, rsvp_id long"
COUNT_SCHEMA = "day date, topic string, yes long"


def topic_answers(documents: DataFrame) -> DataFrame:
    """rsvp_id, day (UTC) and topic for each topic that a yes answer names.

    `documents` holds JSON objects as text in its column `doc`. Topics are the strings at
    group.group_topics[].urlkey; answers without rsvp_id, or with an m_time outside the years
    1970 to 9999, do not count.
    """
    allow_repeated_keys(documents.sparkSession)
    records = documents.select(F.from_json("doc", ANSWER_SCHEMA, STRICT_JSON).alias("r")).select("r.*")
    keys = F.transform(F.try_variant_get("group.group_topics", "$", "array<variant>"), lambda t: F.try_variant_get(t, "$.urlkey", "variant"))
    texts = F.transform(keys, lambda k: F.when(F.schema_of_variant(k) == "STRING", F.try_variant_get(k, "$", "string")))
    counts = (F.col("response") == "yes") & F.col("rsvp_id").isNotNull() & F.col("m_time").between(0, LAST_MS)
    day = F.date_from_unix_date(F.floor(F.col("m_time") / DAY_MS).cast("int"))
    said = emit_where(records, counts, ["rsvp_id", day.alias("day"), F.array_distinct(F.array_compact(texts)).alias("topics")])
    return said.select("rsvp_id", "day", F.explode("topics").alias("topic"))


def new_answers(stream: DataFrame) -> DataFrame:
    """A stream of `topic_answers` without those seen before, as counts of one. What was seen is
    kept as state for good, since an answer can arrive however late."""
    return stream.dropDuplicates(["rsvp_id", "day", "topic"]).select("day", "topic", F.lit(1).cast("long").alias("yes"))


def add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "topic").agg(F.sum("yes").alias("yes"))


def trends(counts: DataFrame) -> DataFrame:
    """Per day and topic of `counts` (one row each): yes, week_before (the seven days before), lift
    (the topic's share of the day's answers over its share of that week's) and its rank in the day.

    Lift and rank are null for a topic without answers in the week before. Equal lifts share a
    rank; unequal ones are told apart up to 67 million answers per topic and week.
    """
    day_number = F.unix_date("day")
    earlier = Window.partitionBy("topic").orderBy(day_number).rangeBetween(-7, -1)
    # Each day's total is handed on to the seven days after it, as a window over all days would be one task.
    days = counts.groupBy("day").agg(F.sum("yes").alias("n")).select("n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda k: F.date_add("day", k))).alias("later", "day"))
    totals = days.groupBy("day").agg(F.sum(F.when(F.col("later") == 0, F.col("n"))).alias("of_day"),
                                     F.sum(F.when(F.col("later") > 0, F.col("n"))).alias("of_week"))
    rows = counts.withColumn("week_before", F.coalesce(F.sum("yes").over(earlier), F.lit(0).cast("long"))).join(totals, "day")
    # Within a day the order of lifts is that of these quotients, which are equal if the lifts are.
    growth = F.when(F.col("week_before") > 0, F.col("yes") / F.col("week_before"))
    lift = growth * (F.col("of_week") / F.col("of_day"))
    rank = F.rank().over(Window.partitionBy("day").orderBy(growth.desc_nulls_last()))
    return rows.select("day", "topic", "yes", "week_before", lift.alias("lift"), F.when(growth.isNotNull(), rank).alias("rank"))
