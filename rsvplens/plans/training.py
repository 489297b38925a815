"""Training, evaluation and scoring jobs built on the archive's feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import evaluation as E
from ..operators import model as Mdl
from . import common


def split_feature_table(archive: DataFrame, write: bool = True) -> DataFrame:
    """Feature rows with their bucket and split, written once for reuse by
    fitting, scoring and evaluation."""
    feats = A.split_train_test(A.build_training_table(archive))
    return common.materialize(feats, name="features") if write else feats


def train_and_evaluate(archive: DataFrame, model_path: str | None = None, overwrite: bool = False,
                       **params) -> DataFrame:
    """Fit on the training split, score the test split, report AUC and
    optionally save the fitted pipeline. One row."""
    spark = archive.sparkSession
    feats = split_feature_table(archive)
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    model, n_train = Mdl.fit_classifier(train, **params)
    if model_path:
        Mdl.save_model(spark, model, model_path, overwrite)
    # The hold-out rows are scored once (margin, probability, class) and kept
    # beside the model; the evaluation reads them back.
    scored = common.materialize(model.score(test, keep_margin=True), name="holdout-scores")
    metric = E.evaluate_auc(scored, "margin", "label", 0).first()
    n_test = metric["n_pos"] + metric["n_neg"]
    return spark.createDataFrame(
        [(n_train, n_test, model.coefficients[0], model.coefficients[1], model.intercept,
          metric["metric"], metric["larger_is_better"], metric["value"])],
        "train_rows bigint, test_rows bigint, coef_lat double, coef_lon double, intercept double, "
        "metric string, larger_is_better boolean, auc double")


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out feature rows."""
    feats = split_feature_table(common.archive(spark, folder))
    return feats.filter(F.col("split") == "test")


def score_test_rows(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Held-out rows scored by a registry model: _id, label, margin,
    probability, prediction."""
    model = Mdl.select_registry_model(common.registry(spark, folder), model_id)
    return model.score(test_rows(spark, folder), keep_margin=True).select(
        "_id", "label", "margin", "probability", "prediction")
