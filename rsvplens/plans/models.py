"""Jobs that fit, save, load, score and compare response models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import evaluation as E
from ..operators import model as Mdl
from ..session import scratch_path
from . import common, training
from .feed import ARCHIVE_FIELDS_SQL, SPLIT_SQL, TRAINING_TABLE_SQL


def fit_response_classifier(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Elastic-net logistic weights fitted on the training split."""
    feats = training.split_feature_table(common.archive(spark, folder))
    model, n = Mdl.fit_classifier(feats.filter(F.col("split") == "train"), **params)
    return Mdl.fit_summary(spark, model, n)


def fit_on_full_archive(spark: SparkSession, folder: str, model_path: str | None = None,
                        overwrite: bool = False, **params) -> DataFrame:
    """The production model fitted on every feature row and saved for the
    stream scorer (features [group_lat, group_lon], threshold 0.1)."""
    feats = common.materialize(A.build_training_table(common.archive(spark, folder)), name="features")
    model, n = Mdl.fit_classifier(feats, **params)
    Mdl.save_model(spark, model, model_path or scratch_path(spark, "model"), overwrite)
    return Mdl.fit_summary(spark, model, n)


def train_response_model(spark: SparkSession, folder: str, model_path: str | None = None,
                         overwrite: bool = False, **params) -> DataFrame:
    """Fit on the training split, report hold-out AUC, save the fitted model."""
    return training.train_and_evaluate(common.archive(spark, folder),
                                       model_path or scratch_path(spark, "model"), overwrite, **params)


def save_and_reload_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Saves the newest registry model to a folder, loads it back once and
    scores the test split with the loaded copy."""
    model = Mdl.select_registry_model(common.registry(spark, folder))
    path = model_path or scratch_path(spark, "model")
    Mdl.save_model(spark, model, path)
    loaded = Mdl.load_model(spark, path)
    return loaded.score(training.test_rows(spark, folder)).select("_id", "probability", "prediction")


def score_test_split_with_saved_model(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Held-out rows with margin, probability and class under a registry model."""
    return training.score_test_rows(spark, folder, model_id)


def evaluate_auc_exact(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Exact hold-out area under ROC of a registry model."""
    return E.evaluate_auc(training.score_test_rows(spark, folder, model_id), "margin", "label", 0)


def evaluate_auc_binned(spark: SparkSession, folder: str, model_id: str | None = None,
                        num_bins: int = 1000) -> DataFrame:
    """Hold-out area under ROC from a curve reduced to about `num_bins` points."""
    return E.evaluate_auc(training.score_test_rows(spark, folder, model_id), "margin", "label", num_bins)


def holdout_confusion_counts(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Test rows per (label, prediction) at the model's own threshold."""
    return E.confusion_counts(training.score_test_rows(spark, folder, model_id))


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry model ranked by hold-out AUC, with accuracy."""
    registry = common.registry(spark, folder)
    rows = registry.collect()  # the registry: one small row per saved model
    models = [(Mdl.model_from_registry_row(r.asDict()), r["created_at"]) for r in rows]
    test = training.test_rows(spark, folder).select("_id", "label", "group_lat", "group_lon")
    return E.compare_models(spark, test, models)


def score_archive_batch(spark: SparkSession, folder: str, model_id: str | None = None) -> DataFrame:
    """Every archived document with both coordinates rescored by a registry
    model; the scored table is written and read back."""
    from ..operators.messages import emit_where
    model = Mdl.select_registry_model(common.registry(spark, folder), model_id)
    typed = A.parse_documents(common.archive(spark, folder), A.record_subset(
        {"group": ["group_lat", "group_lon"], "response": None, "rsvp_id": None}))
    lat, lon = F.col("group.group_lat"), F.col("group.group_lon")
    rows = emit_where(typed, lat.isNotNull() & lon.isNotNull(),
                      ["_id", "rsvp_id", "response", lat.alias("group_lat"), lon.alias("group_lon")])
    scored = model.score(rows).select("_id", "rsvp_id", "response", "probability", "prediction")
    return common.materialize(scored, name="scored-archive")


# Result SQL (DuckDB) for the model jobs, built on the feature-table SQL.

_NEWEST_MODEL_SQL = """
SELECT * FROM saved_models ORDER BY created_at DESC, model_id DESC LIMIT 1
"""

# Margin of a feature row under a model: coefficients[i] times the column
# named by feature_cols[i], plus the intercept.
_MARGIN_SQL = """
m.intercept + (SELECT sum(x.c * CASE x.f WHEN 'group_lat' THEN t.group_lat WHEN 'group_lon' THEN t.group_lon END)
               FROM (SELECT unnest(m.coefficients) AS c, unnest(m.feature_cols) AS f) x)
"""

SCORED_TEST_SQL = f"""
WITH f AS ({TRAINING_TABLE_SQL}), s AS ({SPLIT_SQL}),
t AS (SELECT f.* FROM f JOIN s USING (_id) WHERE s.split = 'test'),
m AS ({_NEWEST_MODEL_SQL}),
g AS (SELECT t._id, t.label, {_MARGIN_SQL} AS margin, m.threshold FROM t, m)
SELECT _id, label, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM g
"""

RELOADED_MODEL_SCORES_SQL = f"""
SELECT _id, probability, prediction FROM ({SCORED_TEST_SQL})
"""

EXACT_AUC_SQL = f"""
WITH s AS ({SCORED_TEST_SQL}),
g AS (SELECT margin, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
      FROM s GROUP BY margin),
c AS (SELECT margin, p, n,
             coalesce(sum(n) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
t AS (SELECT sum(p) AS n_pos, sum(n) AS n_neg, sum(p * (below + 0.5 * n)) AS u FROM c)
SELECT 'areaUnderROC' AS metric, true AS larger_is_better, CAST(n_pos AS BIGINT) AS n_pos,
       CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE u / (n_pos * n_neg) END AS value
FROM t
"""

CONFUSION_COUNTS_SQL = f"""
WITH s AS ({SCORED_TEST_SQL}),
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) v(label, prediction))
SELECT cells.label, cells.prediction, count(s._id) AS n
FROM cells LEFT JOIN s ON s.label = cells.label AND s.prediction = cells.prediction
GROUP BY cells.label, cells.prediction
"""

ARCHIVE_SCORES_SQL = f"""
WITH t AS ({ARCHIVE_FIELDS_SQL}), m AS ({_NEWEST_MODEL_SQL}),
g AS (SELECT t._id, t.rsvp_id, t.response, {_MARGIN_SQL} AS margin, m.threshold
      FROM t, m WHERE t.group_lat IS NOT NULL AND t.group_lon IS NOT NULL)
SELECT _id, rsvp_id, response, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM g
"""

MODEL_COMPARISON_SQL = f"""
WITH f AS ({TRAINING_TABLE_SQL}), s AS ({SPLIT_SQL}),
t AS (SELECT f.* FROM f JOIN s USING (_id) WHERE s.split = 'test'),
sc AS (SELECT m.model_id, m.created_at, t.label, {_MARGIN_SQL} AS margin, m.threshold
       FROM t, saved_models m),
g AS (SELECT model_id, margin, count(*) FILTER (WHERE label = 1.0) AS p,
             count(*) FILTER (WHERE label = 0.0) AS n FROM sc GROUP BY model_id, margin),
c AS (SELECT model_id, p, n,
             coalesce(sum(n) OVER (PARTITION BY model_id ORDER BY margin
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
auc AS (SELECT model_id, CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
                              ELSE sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
        FROM c GROUP BY model_id),
acc AS (SELECT model_id, created_at, count(*) AS n_test,
               avg(CASE WHEN (CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END) = label
                        THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM sc GROUP BY model_id, created_at)
SELECT acc.model_id, acc.created_at, acc.n_test, auc.auc, acc.accuracy,
       CAST(rank() OVER (ORDER BY auc.auc DESC NULLS LAST) AS INTEGER) AS rank
FROM acc JOIN auc USING (model_id)
"""
