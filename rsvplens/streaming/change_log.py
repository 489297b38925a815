"""Sums kept current by a stream.

Each micro-batch writes what it changed to a folder of its own, replaced on replay. Every
`FOLD_EVERY` micro-batches the changes so far are added up into one table, so that a reader
adds a bounded number of folders to it, however long the job has run. Output and
checkpoint belong together: a new count starts in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..session import path_exists
from .runner import with_trigger, write_batch_folder

FOLD_EVERY = 100


@dataclass(frozen=True)
class ChangeLog:
    """Changes with the columns of `schema` in `out_dir`; `add_up` adds those of the same key."""

    out_dir: str
    schema: str
    add_up: Callable[[DataFrame], DataFrame]

    def _folded(self, spark: SparkSession, before: int) -> tuple[int, DataFrame | None]:
        """The newest added-up table made before micro-batch `before`, and the first micro-batch it lacks."""
        for epoch in range((before - 1) // FOLD_EVERY * FOLD_EVERY, 0, -FOLD_EVERY):
            if path_exists(spark, f"{self.out_dir}/folded/epoch={epoch}/_SUCCESS"):
                return epoch, spark.read.parquet(f"{self.out_dir}/folded/epoch={epoch}")
        return 0, None

    def _before(self, spark: SparkSession, before: int) -> DataFrame:
        """All changes written by the micro-batches before `before`, added up as far as possible."""
        first, rows = self._folded(spark, before)
        paths = [p for n in range(first, before) if path_exists(spark, p := f"{self.out_dir}/changes/epoch={n}")]
        recent = spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
        return recent if rows is None else rows.unionByName(recent)

    def changes(self, spark: SparkSession) -> DataFrame:
        """All changes as of the last micro-batch; those of one key can be in several rows."""
        last = spark.read.text(f"{self.out_dir}/last").first()["value"]
        return self._before(spark, int(last) + 1)

    def write_batch(self, changes: DataFrame, epoch: int) -> None:
        """Write the changes of one micro-batch."""
        spark = changes.sparkSession
        write_batch_folder(self.add_up(changes), f"{self.out_dir}/changes", epoch)
        if epoch and epoch % FOLD_EVERY == 0:
            write_batch_folder(self.add_up(self._before(spark, epoch)), f"{self.out_dir}/folded", epoch)
        spark.createDataFrame([(str(epoch),)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.out_dir}/last")

    def start(self, changes: DataFrame, interval: str | None) -> StreamingQuery:
        """Start writing a stream of changes."""
        writer = (changes.writeStream.outputMode("append").foreachBatch(self.write_batch)
                  .option("checkpointLocation", f"{self.out_dir}/checkpoint"))
        return with_trigger(writer, interval).start()
