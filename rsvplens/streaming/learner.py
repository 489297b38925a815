"""Online learner as a streaming job.

Each micro-batch: rows the learner cannot use go to the rejects table; the
labelled points are cut into 5-second batches by message time and learned in
increasing batch id, starting from the weights stored by the previous
micro-batch. Weights, per-row predictions and a one-row pointer (latest
weights and batch id) are written to folders named by the micro-batch id and
replaced on replay; the (label, prediction) lines go to one text folder per
5-second batch. A restart replays the unfinished micro-batch from the same
pointer, so it gives the same rows once.

Messages are not ordered by time, so a micro-batch may hold rows of a batch
that an earlier micro-batch already learned. The learner then goes back to the
weights before the earliest such batch and learns again every batch from there
on, from the stored points of those batches plus the new rows. The new rows
supersede the earlier ones: readers keep, per batch id (weights) or per
message (predictions), the row of the latest micro-batch (`current_weights`,
`current_predictions`), so the result is the same as learning the whole
stream in batch.

Micro-batches are numbered on through all runs over a state folder, so a new
checkpoint adds to what is there and goes on from the stored weights; messages that it
reads again count once. Going back reads only the micro-batches that reached the batch in
question, which are found by a binary search over the pointers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from ..operators import messages as M
from ..operators import online as O
from ..session import path_exists
from .runner import run_id, with_trigger, write_batch_folder, write_text_folders

LEARN_INTERVAL = "5 seconds"
POINTER_SCHEMA = "w_lat double, w_lon double, batch_id bigint"
POINT_COLUMNS = ["partition", "offset", "timestamp", "batch_id", "label", "group_lat", "group_lon"]


def pair_lines(predicted: DataFrame) -> DataFrame:
    """'(label,prediction)' text per row, both printed as doubles, e.g. '(1.0,0.0)'."""
    return predicted.select("batch_id", F.concat(
        F.lit("("), F.col("label").cast("string"), F.lit(","), F.col("prediction").cast("string"),
        F.lit(")")).alias("line"))


def _latest_per(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest micro-batch (`epoch`) for each key."""
    w = Window.partitionBy(*key).orderBy(F.col("epoch").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def current_weights(spark: SparkSession, state_dir: str, epochs: range | None = None) -> DataFrame | None:
    """The weights table: one row per learned batch, from the latest
    micro-batch that learned it (optionally only some micro-batches)."""
    df = _read_epochs(spark, f"{state_dir}/weights", epochs)
    return None if df is None else _latest_per(df, ["batch_id"])


def current_predictions(spark: SparkSession, state_dir: str, epochs: range | None = None,
                        from_batch: int | None = None) -> DataFrame | None:
    """Per-row predictions, each message's row from the latest micro-batch (optionally of
    some micro-batches only); with `from_batch`, only rows of batches from that id on. A
    message keeps its batch id in every micro-batch, so that filter is applied before the
    deduplication and reaches the Parquet scan."""
    df = _read_epochs(spark, f"{state_dir}/predictions", epochs)
    if df is None:
        return None
    if from_batch is not None:
        df = df.filter(F.col("batch_id") >= F.lit(from_batch))
    return _latest_per(df, ["partition", "offset"])


def _read_epochs(spark: SparkSession, path: str, epochs: range | None) -> DataFrame | None:
    """The table at `path`, or only the folders of some micro-batches, without looking at others."""
    if epochs is None:
        return spark.read.parquet(path) if path_exists(spark, path) else None
    folders = [f"{path}/epoch={n}" for n in epochs]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


class _Pointer(NamedTuple):
    """Where the learner stood after a micro-batch."""

    w_lat: float
    w_lon: float
    batch_id: int | None


def _pointer(spark: SparkSession, state_dir: str, epoch: int) -> _Pointer:
    if epoch < 0:
        return _Pointer(0.0, 0.0, None)
    row = spark.read.schema(POINTER_SCHEMA).parquet(f"{state_dir}/latest/epoch={epoch}").first()
    return _Pointer(*row)


def _first_reaching(spark: SparkSession, state_dir: str, epoch: int, batch_id: int) -> int:
    """The first micro-batch after which batches up to `batch_id` or later were learned, given that
    this holds after `epoch`. The last learned batch only ever grows, so steps back double
    until it lies before `batch_id`, and the rest is halved."""
    reaches = lambda n: n >= 0 and (last := _pointer(spark, state_dir, n).batch_id) is not None and last >= batch_id
    reached, step = epoch, 1
    while reaches(reached - step):
        reached, step = reached - step, 2 * step
    short = max(reached - step, -1)
    while reached - short > 1:
        middle = (reached + short) // 2
        reached, short = (middle, short) if reaches(middle) else (reached, middle)
    return reached


def _first_epoch(spark: SparkSession, state_dir: str, run: str) -> int:
    """The number that the first micro-batch of a run has in the state folder: it follows those
    of earlier runs, and stays the same when the run restarts."""
    path = f"{state_dir}/runs/run={run}"
    if not path_exists(spark, path):
        latest = f"{state_dir}/latest"
        last = spark.read.parquet(latest).agg(F.max("epoch")).first()[0] if path_exists(spark, latest) else -1
        spark.createDataFrame([(last + 1,)], "first int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path).first()[0]


def learn_micro_batch(batch: DataFrame, epoch: int, state_dir: str, interval_ms: int = 5000) -> None:
    """Learn the micro-batch numbered `epoch` in the state folder."""
    spark = batch.sparkSession
    view = M.online_view(batch, topic=None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch_folder(M.rejects_of(view), f"{state_dir}/rejects", epoch)
        points = M.points_of(view).withColumn("batch_id", O.time_batch_id("timestamp", interval_ms))
        points = points.select(*POINT_COLUMNS)
        pointer = _pointer(spark, state_dir, epoch - 1)
        start = pointer.w_lat, pointer.w_lon
        first_new = points.agg(F.min("batch_id")).first()[0]
        if first_new is not None and pointer.batch_id is not None and first_new <= pointer.batch_id:
            # Rows of batches already learned: go back before the earliest one
            # and learn again from there, with the stored points of those batches.
            affected = range(_first_reaching(spark, state_dir, epoch - 1, first_new), epoch)
            stored = current_predictions(spark, state_dir, affected, first_new).select(*POINT_COLUMNS)
            points = points.unionByName(stored).dropDuplicates(["partition", "offset"])
            learned = current_weights(spark, state_dir, affected).filter(F.col("batch_id") >= first_new)
            start = tuple(learned.orderBy("batch_id").select("prev_w_lat", "prev_w_lon").first())
        weights = O.learn_online(O.reduce_batches(points), start,
                                 work_dir=f"{state_dir}/work/epoch={epoch}",
                                 out_path=f"{state_dir}/weights/epoch={epoch}")
        predicted = O.predict_with_weights(points, weights)
        write_batch_folder(predicted.select(*POINT_COLUMNS, "prediction"), f"{state_dir}/predictions", epoch)
        newest = weights.orderBy(F.col("batch_id").desc()).select("w_lat", "w_lon", "batch_id").first() or pointer
        (spark.createDataFrame([tuple(newest)], POINTER_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{state_dir}/latest/epoch={epoch}"))
        write_text_folders(pair_lines(spark.read.parquet(f"{state_dir}/predictions/epoch={epoch}")), f"{state_dir}/pairs")
    finally:
        view.unpersist()


def start_learner(stream: DataFrame, state_dir: str, checkpoint: str,
                  interval: str | None = LEARN_INTERVAL) -> StreamingQuery:
    """Starts the online learner on a stream of envelope rows of the live topic."""
    writer = (stream.writeStream.foreachBatch(lambda df, n: learn_micro_batch(
                  df, _first_epoch(df.sparkSession, state_dir, run_id(df.sparkSession, checkpoint)) + n, state_dir))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()
