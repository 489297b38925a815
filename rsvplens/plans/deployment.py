"""Jobs that follow the deployed model, look for a better one, and deploy it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import evaluation as E
from ..operators import history
from ..operators import messages as M
from ..operators import model as Mdl
from ..operators import online as O
from ..operators import registry as R
from ..operators import thresholds
from ..session import scratch_path
from . import common, training
from .online import labeled_points_in_batches


def train_with_group_history(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Two models on the same rows, one over location alone and one that also knows how the group's
    earlier answers went: their areas under ROC on the test rows, and the weight of the history."""
    rows = A.build_training_table(common.archive(spark, folder), {"group_id": ("group", "group_id"), "m_time": ("m_time", None)})
    rows = common.materialize(A.split_train_test(rows), name="timed-features")
    rows = common.materialize(history.with_group_history(rows), name="history-features")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    areas, fitted = [], None
    for cols in (A.FEATURES, [*A.FEATURES, "history"]):
        if not train.isEmpty():
            fitted, _ = Mdl.fit_classifier(train, cols, **params)
        areas.append(E.area_under_roc(fitted.score(test, keep_margin=True)) if fitted else None)
    return spark.createDataFrame([(train.count(), test.count(), fitted.coefficients[2] if fitted else None, *areas)],
                                 "train_rows bigint, test_rows bigint, coef_history double, auc_location double, auc_history double")


def daily_quality_of_deployed_model(spark: SparkSession, folder: str) -> DataFrame:
    """For every day of live answers, how well the newest saved model predicts them."""
    model = Mdl.select_registry_model(common.registry(spark, folder))
    records = M.parse_rsvp_records(common.messages(spark, folder), keep=("timestamp",))
    lat, lon = F.col("group.group_lat"), F.col("group.group_lon")
    known = ~F.col("corrupt") & lat.isNotNull() & lon.isNotNull() & F.col("response").isNotNull()
    rows = M.emit_where(records, known, [F.to_date("timestamp").alias("day"), lat.alias("group_lat"), lon.alias("group_lon"),
                                         M.label_unless_no(F.col("response")).alias("label")])
    scored = common.materialize(model.score(rows, keep_margin=True), name="daily-scores")
    days = scored.groupBy("day").agg(
        F.count("*").alias("n_rows"), F.count(F.when(F.col("label") == 1.0, 1)).alias("n_positive"),
        F.avg("probability").alias("mean_probability"), F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"))
    return days.join(E.area_under_roc_by(scored, ["day"]), "day").select(
        "day", "n_rows", "n_positive", "mean_probability", "accuracy", "auc")


def _registry_path(spark: SparkSession, folder: str, path: str | None) -> str:
    """The registry to work on: `path`, or a new one that starts with the table saved_models."""
    if path is None:
        path = scratch_path(spark, "registry")
        R.create_registry(common.registry(spark, folder), path)
    return path


def retrain_and_promote(spark: SparkSession, folder: str, registry_path: str | None = None, **params) -> DataFrame:
    """Train a candidate on the archive and deploy it if it ranks the held-out rows better than the
    deployed model. When another model is deployed meanwhile, the candidate is compared with that one."""
    path = _registry_path(spark, folder, registry_path)
    rows = training.split_feature_table(common.archive(spark, folder))
    candidate, n_train = Mdl.fit_classifier(rows.where("split = 'train'"), **params)
    test = rows.where("split = 'test'")
    candidate_auc = E.area_under_roc(candidate.score(test, keep_margin=True))
    while True:
        registry = R.read_registry(spark, path)
        seen, deployed = R.current_version(registry), Mdl.select_registry_model(registry)
        deployed_auc = E.area_under_roc(deployed.score(test, keep_margin=True))
        better = candidate_auc is not None and candidate_auc > deployed_auc
        if not better or R.promote(R.registry_rows(spark, candidate, n_train, "retrained on the archive", **params), path, seen):
            break
    return spark.createDataFrame([(deployed.model_id, deployed_auc, candidate_auc, test.count(), better)],
                                 "deployed_id string, deployed_auc double, candidate_auc double, test_rows bigint, promoted boolean")


def set_decision_threshold(spark: SparkSession, folder: str, registry_path: str | None = None) -> DataFrame:
    """Find the threshold at which the deployed model tells yes from no most evenly on the training rows,
    and deploy the model with it if that also holds on the test rows."""
    path = _registry_path(spark, folder, registry_path)
    rows = training.split_feature_table(common.archive(spark, folder))
    while True:
        registry = R.read_registry(spark, path)
        seen, model = R.current_version(registry), Mdl.select_registry_model(registry)
        scored = common.materialize(model.score(rows).select("split", "label", "probability"), name="threshold-scores")
        found = thresholds.most_balanced(scored.where("split = 'train'"))
        new = model.threshold if found is None else found
        old_balance, new_balance = thresholds.balance(scored.where("split = 'test'"), [model.threshold, new])
        better = new_balance is not None and new_balance > old_balance
        entry = registry.where(F.col("model_id") == model.model_id).withColumn("threshold", F.lit(new))
        if not better or R.promote(entry, path, seen):
            break
    return spark.createDataFrame([(model.model_id, model.threshold, new, old_balance, new_balance, better)],
                                 "model_id string, old_threshold double, new_threshold double, old_balance double, "
                                 "new_balance double, deployed boolean")


def compare_batch_and_online_learner(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed model, the online learner, and the online learner on coordinates scaled to -1..1, each
    judged on the live answers before it has learned from them."""
    points = common.materialize(labeled_points_in_batches(spark, folder), name="points")
    scaled = points.withColumn("group_lat", F.col("group_lat") / 90).withColumn("group_lon", F.col("group_lon") / 180)
    judged = Mdl.select_registry_model(common.registry(spark, folder)).score(points).select(F.lit("batch").alias("learner"), "label", "prediction")
    for name, rows in (("online", points), ("online_scaled", scaled)):
        predicted = O.predict_with_weights(rows, O.learn_online(O.reduce_batches(rows)), before=True)
        judged = judged.union(predicted.select(F.lit(name), "label", "prediction"))
    share = lambda of, hit: F.avg(F.when(of, hit.cast("int")))
    yes, said_yes = F.col("label") == 1.0, F.col("prediction") == 1.0
    found = judged.groupBy("learner").agg(F.count("*").alias("n_rows"), F.avg((yes == said_yes).cast("int")).alias("accuracy"),
                                          share(yes, said_yes).alias("recall"), share(~yes, said_yes).alias("false_alarms"))
    learners = spark.createDataFrame([("batch",), ("online",), ("online_scaled",)], "learner string")
    return learners.join(found, "learner", "left").fillna(0, ["n_rows"])
