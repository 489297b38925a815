"""Score live RSVP messages with a saved model and append the scored rows as
JSON files. The model is loaded once when the query starts and never
refreshed; scoring is a projection, so the query keeps no state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import messages as M
from ..operators.model import ResponseModel
from .archiver import commit_positions
from .runner import run_id, with_trigger, write_batch_folder

SCORE_INTERVAL = "3 seconds"
SCORED_COLUMNS = ["partition", "offset", "group_city", "group_lat", "group_lon", "response",
                  "probability", "prediction"]


def score_messages(messages: DataFrame, model: ResponseModel, require_complete: bool = True) -> DataFrame:
    """Scored rows of non-corrupt messages with both coordinates; with
    `require_complete`, also all nine top-level fields non-null. The response
    stays as read: no label is derived."""
    records = M.parse_rsvp_records(messages, topic=None)
    keep = ~F.col("corrupt") & F.col("group.group_lat").isNotNull() & F.col("group.group_lon").isNotNull()
    if require_complete:
        keep = keep & M.complete_record(records)
    rows = M.emit_where(records, keep, [
        "partition", "offset", F.col("group.group_city").alias("group_city"),
        F.col("group.group_lat").alias("group_lat"), F.col("group.group_lon").alias("group_lon"), "response"])
    return model.score(rows).select(*SCORED_COLUMNS)


def start_scorer(stream: DataFrame, model: ResponseModel, out_path: str, checkpoint: str,
                 interval: str | None = SCORE_INTERVAL, require_complete: bool = True) -> StreamingQuery:
    """Appends scored rows to JSON files under `out_path`; the checkpoint lives
    apart from the output, and the file sink's log keeps a restart from
    writing any batch twice."""
    scored = score_messages(stream, model, require_complete)
    writer = (scored.writeStream.format("json").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return with_trigger(writer, interval).start()


def start_committing_scorer(stream: DataFrame, model: ResponseModel, out_dir: str, checkpoint: str,
                            group: str, interval: str | None = SCORE_INTERVAL,
                            require_complete: bool = True) -> StreamingQuery:
    """As `start_scorer`, but each batch's JSON goes to its own folder and the
    group's next positions are committed after the batch is written."""

    def run(batch: DataFrame, n: int) -> None:
        batch, run_ = batch.persist(), run_id(batch.sparkSession, checkpoint)
        try:
            write_batch_folder(score_messages(batch, model, require_complete), f"{out_dir}/scored", n, "json", run_)
            commit_positions(batch, f"{out_dir}/commits", group, n, run_)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()
