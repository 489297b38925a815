"""Current state per RSVP id: the latest answer wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .messages import emit_where

STATE_COLUMNS = ["rsvp_id", "m_time", "response", "group_id", "member_id", "source", "versions"]


def state_records(archive_typed: DataFrame | None = None, live_records: DataFrame | None = None) -> DataFrame:
    """Records that take part in the state, each with a unique identity:
    archived rows by store id, live messages by (partition, offset)."""
    parts = []
    if archive_typed is not None:
        parts.append(archive_typed.select(
            F.concat(F.lit("a:"), F.col("_id")).alias("record_key"), "rsvp_id", "m_time", "response",
            F.col("group.group_id").alias("group_id"), F.col("member.member_id").alias("member_id"),
            F.lit("archive").alias("source"), F.lit(0).alias("_live"),
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
            F.col("_id")))
    if live_records is not None:
        parts.append(live_records.select(
            F.concat(F.lit("l:"), F.col("partition").cast("string"), F.lit(":"),
                     F.col("offset").cast("string")).alias("record_key"),
            "rsvp_id", "m_time", "response",
            F.col("group.group_id").alias("group_id"), F.col("member.member_id").alias("member_id"),
            F.lit("live").alias("source"), F.lit(1).alias("_live"), "partition", "offset",
            F.lit(None).cast("string").alias("_id"), "corrupt"))
    kept = []
    for p in parts:
        ok = F.col("rsvp_id").isNotNull() & F.col("m_time").isNotNull()
        if "corrupt" in p.columns:
            ok = ok & ~F.col("corrupt")
        cols = [c for c in p.columns if c != "corrupt"]
        kept.append(emit_where(p, ok, cols))
    out = kept[0]
    for p in kept[1:]:
        out = out.unionByName(p)
    return out


def current_state(records: DataFrame) -> DataFrame:
    """One row per rsvp_id from its winning record: the largest m_time, then a
    live record over an archived one, then the larger (partition, offset) or
    the larger store id; `versions` counts distinct records of the id.

    The winner is a max over an ordering struct, so it combines map-side and
    a hot id costs one row per partition in the shuffle. Records are first
    made distinct by identity, so merging the same input twice changes nothing.
    """
    distinct = records.dropDuplicates(["record_key"])
    order = F.struct("m_time", "_live", "partition", "offset", "_id",
                     "response", "group_id", "member_id", "source")
    agg = distinct.groupBy("rsvp_id").agg(F.max(order).alias("_w"), F.count(F.lit(1)).alias("versions"))
    return agg.select("rsvp_id", F.col("_w.m_time").alias("m_time"), F.col("_w.response").alias("response"),
                      F.col("_w.group_id").alias("group_id"), F.col("_w.member_id").alias("member_id"),
                      F.col("_w.source").alias("source"), "versions")


# Record fields the state needs; archive documents are parsed for these only.
STATE_FIELDS = {"group": ["group_id"], "member": ["member_id"], "m_time": None,
                "response": None, "rsvp_id": None}


def merge_rsvp_state(archive_typed: DataFrame, live_records: DataFrame) -> DataFrame:
    """State table from archived rows and parsed live messages."""
    return current_state(state_records(archive_typed, live_records))


def bucket_of(rsvp_id, block_size: int) -> F.Column:
    """Block of consecutive ids an RSVP belongs to."""
    return F.floor(rsvp_id / F.lit(block_size)).cast("bigint")


def upsert_state(spark, state_dir: str, records: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Merge `records` (see `state_records`) into the state kept under
    `state_dir`, rewriting only the blocks of rsvp_id that they touch.

    The folder holds `records/` (every record seen, by identity) and `state/`
    (one row per rsvp_id), both partitioned by blocks of `block_size`
    consecutive ids. Ids grow over time and revisions reuse recent ones, so a
    merge touches few, recent blocks; it recomputes them from their records
    and overwrites those block folders only, so re-running a merge leaves the
    table unchanged. The block size is fixed when the table is created.
    """
    from ..session import path_exists
    rec_path, state_path = f"{state_dir}/records", f"{state_dir}/state"
    incoming = records.withColumn("bucket", bucket_of(F.col("rsvp_id"), block_size))
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return spark.read.parquet(state_path) if path_exists(spark, state_path) else None
    if path_exists(spark, rec_path):
        known = spark.read.parquet(rec_path).filter(F.col("bucket").isin(touched))
        merged = known.unionByName(incoming).dropDuplicates(["record_key"])
    else:
        merged = incoming.dropDuplicates(["record_key"])
    # Stage the merged records first: the overwrite below replaces the files
    # that `known` is read from.
    staged = f"{state_dir}/staging"
    merged.write.mode("overwrite").partitionBy("bucket").parquet(staged)
    merged = spark.read.parquet(staged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(rec_path))
    state = current_state(merged).withColumn("bucket", bucket_of(F.col("rsvp_id"), block_size))
    (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(state_path))
    return spark.read.parquet(state_path).select(*STATE_COLUMNS)
