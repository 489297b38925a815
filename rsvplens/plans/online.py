"""Jobs of the online learner over the message log and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..operators import online as O
from . import common


def labeled_points_in_batches(spark: SparkSession, folder: str, interval_ms: int = 5000) -> DataFrame:
    points = M.online_labeled_points(common.messages(spark, folder))
    return points.withColumn("batch_id", O.time_batch_id("timestamp", interval_ms))


def _learned(spark: SparkSession, folder: str):
    points = common.materialize(labeled_points_in_batches(spark, folder), name="points")
    return points, O.learn_online(O.reduce_batches(points))


def online_weights_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after each non-empty 5-second batch of live messages."""
    _, weights = _learned(spark, folder)
    return weights.select("batch_id", "w_lat", "w_lon", "n_rows", "iterations")


def online_accuracy_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows, positives and rows predicted right after learning."""
    points, weights = _learned(spark, folder)
    return O.batch_accuracy(O.predict_with_weights(points, weights))


def prequential_online_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows predicted right by the weights from before the batch."""
    points, weights = _learned(spark, folder)
    return O.batch_accuracy(O.predict_with_weights(points, weights, before=True))


def online_backfill_from_archive(spark: SparkSession, folder: str, interval_s: int = 5) -> DataFrame:
    """Warm-up of the learner on the archive, in insert-time batches: the
    insert second is the first 8 hex digits of the store id."""
    from ..functions import payload as P
    P.allow_repeated_keys(spark)
    archive = common.archive(spark, folder)
    probe = P.payload_probe(F.col("doc"))
    df = archive.select("_id", probe.alias("_probe"))
    df = M.with_feature_paths(df)
    second = F.conv(F.substring(F.col("_id"), 1, 8), 16, 10).cast("bigint")
    points = M.emit_where(df, F.col("group_lat").isNotNull() & F.col("group_lon").isNotNull(), [
        F.floor(second / interval_s).cast("bigint").alias("batch_id"),
        M.label_if_yes(F.col("response")).alias("label"), "group_lat", "group_lon"])
    weights = O.learn_online(O.reduce_batches(points))
    return weights.select("batch_id", "w_lat", "w_lon", "n_rows", "iterations")
