"""Sums over earlier rows, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def totals_before(cells: DataFrame, keys: list[str], order: str, sums: list[str]) -> DataFrame:
    """Adds before_<s> for every column s of `sums`: its sum over the rows with the same
    `keys` and a strictly smaller `order`, 0 where there are none.

    `cells` has one row per keys and order, none of them null. Its rows are dealt to tasks by
    ranges of keys and order, so that a large group is spread over many tasks; each task sums
    its own rows, and what lies in earlier ranges is added from one total per group and range.
    """
    spark = cells.sparkSession
    path = scratch_path(spark, "ranges")
    # Ranges are drawn from a sample, so they are written down before anything relies on them.
    cells.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys, "_range").agg(*(F.sum(s).alias(s) for s in sums)).select(
        *keys, "_range", *(F.sum(s).over(earlier).alias(f"_earlier_{s}") for s in sums))
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = placed.select("*", *(F.sum(s).over(within).alias(f"_own_{s}") for s in sums))
    return own.join(ranges, [*keys, "_range"]).select(*cells.columns, *(
        (F.coalesce(f"_earlier_{s}", F.lit(0)) + F.coalesce(f"_own_{s}", F.lit(0))).alias(f"before_{s}") for s in sums))
