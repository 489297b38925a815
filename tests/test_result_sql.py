"""Jobs compared with the result SQL kept beside them, run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from rsvplens.plans import feed, models, streams

from .compare import assert_same_rows
from .conftest import data_dir

PAIRS = {
    "training_table": (feed.build_training_table, feed.TRAINING_TABLE_SQL),
    "split": (feed.split_train_test, feed.SPLIT_SQL),
    "assembled_features": (feed.assemble_features, feed.ASSEMBLED_FEATURES_SQL),
    "label_disagreements": (feed.label_rule_disagreements, feed.LABEL_DISAGREEMENTS_SQL),
    "response_profile": (feed.profile_response_values, feed.RESPONSE_PROFILE_SQL),
    "consumer_lag": (feed.consumer_lag_per_partition, feed.CONSUMER_LAG_SQL),
    "published_messages": (feed.publish_archive_to_topic, feed.PUBLISHED_MESSAGES_SQL),
    "scored_test": (models.score_test_split_with_saved_model, models.SCORED_TEST_SQL),
    "reloaded_model_scores": (models.save_and_reload_model, models.RELOADED_MODEL_SCORES_SQL),
    "exact_auc": (models.evaluate_auc_exact, models.EXACT_AUC_SQL),
    "confusion_counts": (models.holdout_confusion_counts, models.CONFUSION_COUNTS_SQL),
    "archive_scores": (models.score_archive_batch, models.ARCHIVE_SCORES_SQL),
    "model_comparison": (models.compare_saved_models, models.MODEL_COMPARISON_SQL),
    "live_topic": (streams.read_live_topic, streams.LIVE_TOPIC_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("rsvp_messages", "rsvp_archive", "consumer_commits", "saved_models"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_result_sql(spark, scale, name):
    job, sql = PAIRS[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())
