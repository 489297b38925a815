"""Named Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def named_tables(folder: str, pattern: str) -> str:
    """A path that both batch and stream readers take for the tables in `folder` named `pattern`,
    be they single files or folders of files: streams accept a single file only from a glob."""
    return f"{folder.rstrip('/')}/{{{pattern}}}"
