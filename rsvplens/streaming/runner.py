"""Triggers and per-batch output helpers shared by the streaming jobs."""

from __future__ import annotations

import json
import os
import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..session import mounted_path


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Processing-time micro-batches every `interval` while live; `None` runs
    everything available now and stops (backfills and tests)."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Waits for an available-now query to finish and surfaces its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def write_batch_folder(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", run: str | None = None) -> None:
    """Writes one micro-batch's rows to `<root>/epoch=<n>`, replacing that
    folder, so a replayed batch leaves exactly one copy. Batch numbers start
    again with every checkpoint, so where several runs share `root`, `run` keeps
    their folders apart (`<root>/run=<run>/epoch=<n>`)."""
    df.write.mode("overwrite").format(fmt).save(f"{root}{f'/run={run}' if run else ''}/epoch={batch_id}")


def write_text_folders(lines: DataFrame, root: str) -> None:
    """Writes `lines` (a whole number and a text) as text, in one folder per number
    (`<root>/<name of the number>=<number>`), replacing those that are there. Each is one
    file from one task.

    On a mounted file system the tasks write plain files, as Hadoop starts a process for
    each file that it makes there, which takes far longer than writing a few lines.
    """
    spark, key = lines.sparkSession, lines.columns[0]
    dealt = lines.repartition(spark.sparkContext.defaultParallelism, key)
    mounted = mounted_path(spark, root)
    if mounted is None:
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).text(root)
        return

    os.makedirs(mounted, exist_ok=True)

    def write(rows) -> None:
        for number, group in groupby(rows, lambda row: row[0]):
            folder = f"{mounted}/{key}={number}"
            os.makedirs(folder, exist_ok=True)
            # Readers skip names that start with a dot, so they see all of a file or nothing.
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{row[1]}\n" for row in group)
            os.replace(unfinished, f"{folder}/lines.txt")

    dealt.sortWithinPartitions(key).foreachPartition(write)


def read_text_folders(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The lines that `write_text_folders` wrote: `key` and line. The number comes from each
    file's path, as Spark takes long to make out very many folders as partitions, and each
    core reads many of these small files in one task."""
    lines = spark.read.option("recursiveFileLookup", "true").schema("line string").text(root)
    number = F.regexp_extract("_metadata.file_path", f"/{key}=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
    return lines.select(number.alias(key), "line").coalesce(spark.sparkContext.defaultParallelism)


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint: the same after a restart
    from it, another for a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
