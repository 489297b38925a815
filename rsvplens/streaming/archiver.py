"""Archive every well-formed RSVP message of the live topic exactly once.

Each micro-batch writes three outputs, all into folders named by the run and the
batch id and replaced on replay: the archive (_id, partition, offset, doc), the quarantine
(bad messages with the reason) and the offset audit (range read per
partition). The checkpoint records which offsets each batch id covers, so a
restart replays the unfinished batch with the same input and never skips or
repeats an offset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from ..functions.payload import JSON_SPACE
from ..operators import messages as M
from ..operators import positions as Pos
from ..sources.archive import DocumentStore
from .runner import run_id, with_trigger, write_batch_folder

ARCHIVE_INTERVAL = "5 seconds"


def archive_batch(batch: DataFrame, batch_id: int, out_dir: str, commit_group: str | None = None,
                  run: str | None = None, commits_dir: str | None = None, committed_after: datetime | None = None,
                  store: DocumentStore | None = None) -> None:
    """Archive, quarantine and audit one micro-batch of envelope rows. With a `store`, the
    documents go there as well.

    An archived document's `_id` is 24 hex digits: the message's second, its
    partition and its offset, so a batch written again gives the same ids.
    """
    classified = M.classify_messages(batch, topic=None).select(
        "topic", "partition", "offset", "timestamp", "payload", "reason").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_id = F.lower(F.concat(F.lpad(F.hex(F.unix_seconds("timestamp")), 8, "0"), F.lpad(F.hex("partition"), 4, "0"),
                                    F.lpad(F.hex("offset"), 12, "0")))
        good = classified.filter(F.col("reason").isNull()).select(
            store_id.alias("_id"), "partition", "offset", F.trim(F.col("payload"), F.lit(JSON_SPACE)).alias("doc"))
        write_batch_folder(good, f"{out_dir}/archive", batch_id, run=run)
        if store:
            store.write(good)
        bad = classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "payload", "reason")
        write_batch_folder(bad, f"{out_dir}/quarantine", batch_id, run=run)
        ranges = Pos.offset_ranges(classified, batch_id)
        write_batch_folder(ranges.drop("batch_id"), f"{out_dir}/offsets", batch_id, run=run)
        if commit_group:
            commit_positions(classified, commits_dir or f"{out_dir}/commits", commit_group, batch_id, run, committed_after)
    finally:
        classified.unpersist()


def commit_positions(batch: DataFrame, commits_dir: str, group: str, batch_id: int, run: str | None = None,
                     after: datetime | None = None) -> None:
    """Records, after a batch is written, the next offset to read per partition.
    The commit is dated later than `after`, as the last one recorded counts."""
    now = F.current_timestamp()
    if after is not None:
        now = F.greatest(now, F.lit(after) + F.expr("INTERVAL 1 MILLISECOND") * F.lit(batch_id + 1))
    pos = (batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
           .select(F.lit(group).alias("consumer_group"), "topic", "partition", "committed_offset",
                   now.alias("committed_at"),
                   F.lit(f"batch-{batch_id}").alias("metadata")))
    write_batch_folder(pos, commits_dir, batch_id, run=run)


def start_archiver(stream: DataFrame, out_dir: str, checkpoint: str, interval: str | None = ARCHIVE_INTERVAL,
                   commit_group: str | None = None, commits_dir: str | None = None,
                   committed_after: datetime | None = None, store: DocumentStore | None = None) -> StreamingQuery:
    """Starts the archiver on a stream of envelope rows of the live topic. With a
    `commit_group`, positions go to `commits_dir` (default: beside the archive)."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, n: archive_batch(df, n, out_dir, commit_group, run_id(df.sparkSession, checkpoint),
                                                        commits_dir, committed_after, store))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()
