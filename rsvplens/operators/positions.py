"""Consumer positions: committed offsets, lag and per-batch offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LIVE_TOPIC

# Above this many (group, partition) rows the positions are joined by shuffle
# instead of being broadcast; a topic's partition count keeps it far below.
BROADCAST_POSITIONS_LIMIT = 200_000


def latest_commits(commits: DataFrame, topic: str = LIVE_TOPIC, group: str | None = None) -> DataFrame:
    """(consumer_group, partition, position, last_commit_at): the offset of the
    commit recorded last, ties going to the larger offset. A late, lower commit
    wins, as the store keeps the last write; repeated rows change nothing."""
    c = commits.filter(F.col("topic") == topic)
    if group is not None:
        c = c.filter(F.col("consumer_group") == group)
    last = F.max(F.struct("committed_at", "committed_offset")).alias("_last")
    return (c.groupBy("consumer_group", "partition").agg(last)
            .select("consumer_group", "partition",
                    F.col("_last.committed_offset").alias("position"),
                    F.col("_last.committed_at").alias("last_commit_at")))


def _join_small(big: DataFrame, small: DataFrame, on, how: str) -> DataFrame:
    """Join with `small` broadcast when its row count is below the limit."""
    n = small.count()
    side = F.broadcast(small) if n <= BROADCAST_POSITIONS_LIMIT else small
    return big.join(side, on, how)


def consumer_lag(commits: DataFrame, messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Per consumer group and partition with a commit: the restart position,
    the end offset of the partition and how many messages lie at or beyond
    the position.

    The positions table has one row per group and partition, so it is
    broadcast to the message scan (checked against a limit) and the count is
    combined map-side: no message is shuffled, however skewed the partitions.
    """
    positions = latest_commits(commits, topic)
    live = messages.filter(F.col("topic") == topic).select("partition", "offset")
    # One scan: every message meets the positions of its partition (one per
    # group with a commit there); end offset and unread count combine map-side.
    per_group = (_join_small(live, positions.select("consumer_group", "partition", "position"), "partition", "inner")
                 .groupBy("consumer_group", "partition")
                 .agg((F.max("offset") + 1).alias("end_offset"),
                      F.count(F.when(F.col("offset") >= F.col("position"), 1)).alias("lag")))
    return (positions.join(per_group, ["consumer_group", "partition"], "left")
            .select("consumer_group", "partition", "position", "last_commit_at", "end_offset",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")))


def starting_offsets(commits: DataFrame, group: str, topic: str = LIVE_TOPIC) -> dict[int, int]:
    """`group`'s committed position by partition, for a source to start from. Partitions
    without a commit are left out; the result has one entry per partition of the topic."""
    rows = latest_commits(commits, topic, group).select("partition", "position").collect()
    return {r["partition"]: r["position"] for r in rows}


def unread_messages(messages: DataFrame, commits: DataFrame, group: str, topic: str = LIVE_TOPIC) -> DataFrame:
    """Messages of `topic` at or beyond `group`'s committed position in their
    partition; partitions without a commit start at their earliest offset.
    Works on streaming input (a stream-static join with the positions)."""
    positions = latest_commits(commits, topic, group).select("partition", F.col("position").alias("_start"))
    n = positions.count()
    side = F.broadcast(positions) if n <= BROADCAST_POSITIONS_LIMIT else positions
    live = messages.filter(F.col("topic") == topic)
    return (live.join(side, "partition", "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Offset range read per topic and partition in one micro-batch:
    first offset, one past the last, and the number of messages."""
    return (batch.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "partition",
                    "from_offset", "until_offset", "n_rows"))
