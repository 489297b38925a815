"""Choice of the probability above which a model answers yes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import totals_before


def most_balanced(scored: DataFrame) -> float | None:
    """The threshold with the largest mean of two shares: label 1 rows above it and label 0 rows not above it.

    Candidates lie halfway between neighbouring distinct values of `probability`; ties go to
    the smallest. None if the rows hold fewer than two labels or probabilities.
    """
    is_yes = F.col("label") == 1.0
    cells = scored.groupBy("probability").agg(F.count(F.when(is_yes, 1)).alias("yes"), F.count(F.when(~is_yes, 1)).alias("no"))
    cells = cells.withColumn("model", F.lit(0))
    total = cells.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.max("probability").alias("last")).first()
    if not total["yes"] or not total["no"]:
        return None
    below = totals_before(cells, ["model"], "probability", ["yes", "no"]).where(F.col("probability") < total["last"])
    # Whole numbers, so that equal balances tie exactly.
    exact = lambda c, n: c.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)")
    gain = exact(F.col("before_no") + F.col("no"), total["yes"]) - exact(F.col("before_yes") + F.col("yes"), total["no"])
    best = below.select("probability", gain.alias("gain")).orderBy(F.desc("gain"), "probability").first()
    if best is None:
        return None
    following = cells.where(F.col("probability") > best["probability"]).agg(F.min("probability")).first()[0]
    return (best["probability"] + following) / 2


def balance(scored: DataFrame, at: list[float]) -> list[float | None]:
    """For each threshold of `at`, the mean of the shares of label 1 rows above it and of label 0
    rows not above it. None if the rows hold one label only."""
    is_yes = F.col("label") == 1.0
    share = lambda t: (F.avg(F.when(is_yes, (F.col("probability") > t).cast("int")))
                       + F.avg(F.when(~is_yes, (F.col("probability") <= t).cast("int")))) / 2
    return list(scored.agg(*(share(t).alias(f"t{i}") for i, t in enumerate(at))).first())
