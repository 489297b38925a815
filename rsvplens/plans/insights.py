"""Jobs that describe the feed itself: answers per group and message lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import messages as M
from . import common


def group_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per group of the archive: documents, answered documents, exact 'yes' and
    'no' answers, the yes-rate among answered ones and the distinct members.

    Counts combine map-side, and the distinct-member count is shuffled on
    (group, member), so the hot group spreads over as many tasks as it has
    members. Documents stored twice count twice, as training sees them.
    """
    rows = A.parse_documents(common.archive(spark, folder), A.record_subset(
        {"group": ["group_id"], "member": ["member_id"], "response": None}))
    rows = rows.select(F.col("group.group_id").alias("group_id"),
                       F.col("member.member_id").alias("member_id"), "response")
    out = rows.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("response").alias("answered"),
        F.count(F.when(F.col("response") == "yes", 1)).alias("yes"),
        F.count(F.when(F.col("response") == "no", 1)).alias("no"),
        F.countDistinct("member_id").alias("members"))
    return out.withColumn("yes_rate", F.when(F.col("answered") > 0, F.col("yes") / F.col("answered")))


def message_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition of the live topic: how far the producer time of a message
    trails the RSVP's own time (m_time), in milliseconds. Median and 99th
    percentile come from Spark's distributed quantile sketch; `late_3s` counts
    messages more than 3 seconds behind, the delay an event-time watermark
    would have to tolerate."""
    records = M.parse_rsvp_records(common.messages(spark, folder), keep=("timestamp",))
    lag = (F.unix_millis(F.col("timestamp")) - F.col("m_time")).alias("lateness_ms")
    rows = M.emit_where(records, ~F.col("corrupt") & F.col("m_time").isNotNull(), ["partition", lag])
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lateness_ms").alias("min_ms"),
        F.percentile_approx("lateness_ms", 0.5).alias("p50_ms"),
        F.percentile_approx("lateness_ms", 0.99).alias("p99_ms"),
        F.max("lateness_ms").alias("max_ms"),
        F.count(F.when(F.col("lateness_ms") > 3000, 1)).alias("late_3s"))


def resent_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition of the live topic: messages with a payload, how many of
    them repeat an earlier message byte for byte (earlier by producer time,
    then partition and offset), how many distinct payloads those copies carry,
    and the largest delay in seconds from a payload's first message to a copy.

    Built from aggregations only: payloads are keyed by SHA-256, the first
    message of each payload is a min over (timestamp, partition, offset), and
    counts per (payload, partition) combine map-side, so a payload sent a
    million times is one row per partition in each shuffle.
    """
    live = common.messages(spark, folder).filter((F.col("topic") == "rsvp.live") & F.col("value").isNotNull())
    keyed = live.select(F.sha2(F.col("value"), 256).alias("_h"), "partition", "offset", "timestamp")
    first = keyed.groupBy("_h").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_f"))
    per_part = keyed.groupBy("_h", "partition").agg(F.count(F.lit(1)).alias("n"),
                                                     F.max("timestamp").alias("last_ts"))
    joined = per_part.join(first, "_h")
    is_first_here = (F.col("_f.partition") == F.col("partition")).cast("int")
    copies = F.col("n") - is_first_here
    delay = F.unix_micros(F.col("last_ts")) - F.unix_micros(F.col("_f.timestamp"))
    return joined.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.sum(copies).alias("resent"),
        F.count(F.when(copies > 0, 1)).alias("payloads_resent"),
        (F.max(F.when(copies > 0, delay)) / 1e6).alias("max_delay_s"))
