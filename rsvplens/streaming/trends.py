"""Yes answers per topic and day as a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import trends as T
from .change_log import ChangeLog

COUNT_INTERVAL = "5 seconds"


def _log(out_dir: str) -> ChangeLog:
    return ChangeLog(out_dir, T.COUNT_SCHEMA, T.add_up)


def current_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """`operators.trends.trends` as of the last micro-batch."""
    return T.trends(T.add_up(_log(out_dir).changes(spark)))


def start_topic_counts(answers: DataFrame, out_dir: str, interval: str | None = COUNT_INTERVAL) -> StreamingQuery:
    """Start counting a stream of `operators.trends.topic_answers`."""
    return _log(out_dir).start(T.new_answers(answers), interval)
