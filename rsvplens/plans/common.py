"""Table access and materialisation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.archive import load_archive
from ..sources.tables import read_table


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "rsvp_messages"))


def archive(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_archive(spark, f"{folder.rstrip('/')}/rsvp_archive.parquet"))


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_models")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_commits")


def materialize(df: DataFrame, path: str | None = None, name: str = "table") -> DataFrame:
    """Write `df` as Parquet (default: a new folder in the checkpoint root) and
    read it back, so later stages reuse it and a lost executor does not force
    recomputing its lineage."""
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def append_batch(df: DataFrame, table: str, batch_id: int = 0) -> DataFrame:
    """Append `df` to `table` as batch `batch_id` (its own folder, replaced if
    the batch is written again) and return the batch as read back."""
    path = f"{table}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Parse-heavy inputs read as fewer splits than the session has cores (a
    few large files) are spread round-robin over the cores; inputs that are
    already split finer, as on a cluster, are left as they are."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
