"""Hold-out evaluation: area under ROC, confusion counts, model comparison."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from .model import ResponseModel
from .running import totals_before

METRIC_SCHEMA = "metric string, larger_is_better boolean, n_pos bigint, n_neg bigint, value double"


def class_counts(scored: DataFrame, label_col: str = "label") -> tuple[int, int]:
    row = scored.agg(F.count(F.when(F.col(label_col) == 1.0, 1)).alias("p"),
                     F.count(F.when(F.col(label_col) == 0.0, 1)).alias("n")).first()
    return int(row["p"]), int(row["n"])


def area_under_roc(scored: DataFrame, score_col: str = "margin", label_col: str = "label",
                   num_bins: int = 0) -> float | None:
    """Area under ROC of `score_col` against `label_col`.

    Spark's evaluator sorts the scores across the cluster and accumulates
    per-partition counts, so no step holds all rows. `num_bins=0` keeps every
    distinct score (ties count one half); a positive value reduces the curve
    to about that many points once there are at least twice as many distinct
    scores. Null when either class is missing.
    """
    pos, neg = class_counts(scored, label_col)
    if pos == 0 or neg == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC", numBins=num_bins)
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def evaluate_auc(scored: DataFrame, score_col: str = "margin", label_col: str = "label",
                 num_bins: int = 0) -> DataFrame:
    """One metric row: areaUnderROC, larger is better, class counts, value."""
    spark = scored.sparkSession
    data = scored.select(score_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pos, neg = class_counts(data, label_col)
        value = area_under_roc(data, score_col, label_col, num_bins) if pos and neg else None
    finally:
        data.unpersist()
    return spark.createDataFrame([("areaUnderROC", True, pos, neg, value)], METRIC_SCHEMA)


def area_under_roc_by(scored: DataFrame, keys: list[str], score_col: str = "margin", label_col: str = "label") -> DataFrame:
    """The exact area under ROC of every group of `keys`, as column auc, in one pass for all groups.

    It is the share of a group's pairs of label 1 and label 0 rows in which the former has the
    larger score; a tied pair counts one half. Null for a group with one label only. No group
    is gathered in one task: rows are counted per score first, then summed by ranges of it.
    """
    cells = scored.groupBy(*keys, score_col).agg(F.count(F.when(F.col(label_col) == 1.0, 1)).alias("_pos"),
                                                 F.count(F.when(F.col(label_col) == 0.0, 1)).alias("_neg"))
    won = F.col("_pos") * (F.col("before__neg") + F.col("_neg") / 2)
    pairs = F.sum("_pos").cast("double") * F.sum("_neg")
    return totals_before(cells, keys, score_col, ["_neg"]).groupBy(*keys).agg(
        F.when(pairs > 0, F.sum(won) / F.when(pairs > 0, pairs)).alias("auc"))


def confusion_counts(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Always four rows, one per (label, prediction) in {0,1} x {0,1}.

    The scored rows are aggregated to at most four counts map-side; the fixed
    four-cell grid is then left-joined to them.
    """
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)],
                                  "label double, prediction double")
    counts = (scored.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (cells.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def compare_models(spark: SparkSession, test_rows: DataFrame, models: list[tuple[ResponseModel, object]],
                   label_col: str = "label") -> DataFrame:
    """AUC and accuracy of each model on the same test rows, ranked by AUC
    (ties share the smallest rank).

    The test rows are persisted once and every model scores them with its own
    feature order and threshold; the model list is a registry, so the loop
    runs a fixed, small number of distributed evaluations.
    """
    data = test_rows.persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        # Row count and every model's accuracy in one pass over the rows.
        hits = [F.avg((m.prediction() == F.col(label_col)).cast("double")).alias(f"_a{i}")
                for i, (m, _) in enumerate(models)]
        summary = data.agg(F.count(F.lit(1)).alias("_n"), *hits).first()
        n_test = int(summary["_n"])
        for i, (model, created_at) in enumerate(models):
            auc = area_under_roc(model.score(data, keep_margin=True), "margin", label_col, 0)
            out.append((model.model_id, created_at, n_test, auc, summary[f"_a{i}"]))
    finally:
        data.unpersist()
    # Rank on the driver: `out` holds one row per registry entry.
    aucs = sorted((r[3] for r in out if r[3] is not None), reverse=True)
    ranked = [r + ((1 + sum(1 for a in aucs if a > r[3])) if r[3] is not None else len(out),) for r in out]
    return spark.createDataFrame(
        ranked, "model_id string, created_at timestamp, n_test bigint, auc double, accuracy double, rank int")
