"""Event headcounts as a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import headcount as H
from .change_log import ChangeLog

COUNT_INTERVAL = "5 seconds"


def _log(out_dir: str) -> ChangeLog:
    return ChangeLog(out_dir, H.CHANGE_SCHEMA, H.add_up)


def current_headcounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per event, as of the last micro-batch."""
    return H.headcounts(_log(out_dir).changes(spark))


def start_headcount(answers: DataFrame, out_dir: str, interval: str | None = COUNT_INTERVAL) -> StreamingQuery:
    """Start counting a stream of `operators.headcount.answers`."""
    return _log(out_dir).start(H.answer_changes(answers), interval)
