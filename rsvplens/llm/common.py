"""Helpers shared by the text operators: written intermediates and text blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.session import scratch_path


# Where the tables of this process lie, so that nothing else can be deleted.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the shared checkpoint location and read it
    back, so that later steps and retries start from the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `written` returned, once no later step reads them."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_blocks(texts: Sequence[str], max_chars: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows holding about `max_chars` characters, so that
    the arrays built for a run stay small. A longer text forms a run alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """`df`, which should be written already, marked for broadcasting if it has at most
    `max_rows` rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= max_rows else df
