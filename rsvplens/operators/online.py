"""Online logistic learner over micro-batches of labelled points.

The learner keeps two weights (latitude, longitude), no intercept, and starts
from (0, 0). For each non-empty batch, in increasing batch id, it takes up to
50 full-batch gradient steps of size 0.1 / sqrt(t):

    w <- w - (0.1 / sqrt(t)) * mean((sigmoid(w . x) - y) * x)

and stops the batch early after a step t > 1 whose change is below
0.001 * max(|w|, 1). Weights carry over from batch to batch.

Scale: every row's gradient depends on the weights reached by the previous
batch, so batches are learned in order. The rows of a batch enter only through
their distinct coordinates, so each batch is first reduced to
(batch, lat, lon, rows, positives) with a map-side-combined aggregation; a hot
group adds one row per batch, not one per message. The reduced table is
range-partitioned by batch id into chunks of bounded size and written to the
checkpoint folder; chunks are then learned one after another, each in a single
task that streams its batches in order, and only the final two weights of a
chunk travel to the next. A batch with very many distinct coordinates is learned by
itself: each step adds up its gradient on all cores.
"""

from __future__ import annotations

import math
import sys
import uuid

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..session import checkpoint_root

# The chunk learner runs in Python workers. Pickling this module's functions
# by value ships them with the task, so executors need only NumPy and pandas,
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 0.1
ITERATIONS = 50
TOLERANCE = 1e-3

# Above the first, 1 + exp(-z) is 1 as a double; exp overflows above the second.
SATURATED = 37.0
LARGEST_EXPONENT = math.log(sys.float_info.max)

# A batch of more distinct points than this is learned by all cores.
LARGE_BATCH = 100_000

# Weights tables up to this many rows (about 40 bytes each) are broadcast.
BROADCAST_WEIGHTS_LIMIT = 2_000_000

WEIGHTS_SCHEMA = ("batch_id bigint, w_lat double, w_lon double, n_rows bigint, iterations int, "
                  "prev_w_lat double, prev_w_lon double")


def time_batch_id(ts_col: str = "timestamp", interval_ms: int = 5000):
    """Batch of a row: floor(epoch milliseconds of its timestamp / interval)."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(interval_ms)).cast("bigint")


def reduce_batches(points: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """(batch_id, group_lat, group_lon, n, n_pos): the points of each batch
    grouped by coordinates. The gradient only needs these counts."""
    return (points.groupBy(F.col(batch_col).alias("batch_id"), "group_lat", "group_lon")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_pos")))


def _descend(gradient, w0: float, w1: float, step: float, iterations: int, tol: float) -> tuple[float, float, int]:
    """Gradient steps on one batch; `gradient(w0, w1)` is the mean gradient of its rows."""
    t_done = 0
    for t in range(1, iterations + 1):
        g0, g1 = gradient(w0, w1)
        rate = step / math.sqrt(t)
        n0, n1 = w0 - rate * g0, w1 - rate * g1
        t_done = t
        converged = t > 1 and math.hypot(n0 - w0, n1 - w1) < tol * max(math.hypot(n0, n1), 1.0)
        w0, w1 = n0, n1
        if converged:
            break
    return w0, w1, t_done


def learn_batch(w0: float, w1: float, lat, lon, n, n_pos, step: float = STEP,
                iterations: int = ITERATIONS, tol: float = TOLERANCE) -> tuple[float, float, int]:
    """Gradient steps on one batch given as distinct points with counts."""
    total, points, exp = float(sum(n)), list(zip(lat, lon, n, n_pos)), math.exp

    def gradient(w0: float, w1: float) -> tuple[float, float]:
        g0 = g1 = 0.0
        for a, b, c, d in points:
            z = w0 * a + w1 * b
            # The sigmoid of most margins in degrees is 1 or 0 as a double, which needs no exponential.
            if z > SATURATED:
                r = c - d
            elif z < -LARGEST_EXPONENT:
                r = -d
            else:
                r = c * (1.0 / (1.0 + exp(-z))) - d
            g0 += r * a
            g1 += r * b
        return g0 / total, g1 / total

    return _descend(gradient, w0, w1, step, iterations, tol)


def learn_large_batch(points: DataFrame, w0: float, w1: float, step: float = STEP, iterations: int = ITERATIONS,
                      tol: float = TOLERANCE) -> tuple[float, float, int]:
    """As `learn_batch` for reduced rows of one batch that are many: every step adds up the
    gradient over all partitions, and only its two sums come back."""
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = float(points.agg(F.sum("n")).first()[0])

        def gradient(w0: float, w1: float) -> tuple[float, float]:
            margin = F.lit(w0) * F.col("group_lat") + F.lit(w1) * F.col("group_lon")
            off = F.col("n") / (1 + F.exp(-margin)) - F.col("n_pos")
            sums = points.agg(F.sum(off * F.col("group_lat")), F.sum(off * F.col("group_lon"))).first()
            return sums[0] / total, sums[1] / total

        return _descend(gradient, w0, w1, step, iterations, tol)
    finally:
        points.unpersist()


def _chunk_learner(start: tuple[float, float], step: float, iterations: int, tol: float):
    """mapInPandas body: learns the sorted batches of one chunk in order."""

    def run(frames):
        w0, w1 = start
        carry = None
        for pdf in frames:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            ids = pdf["batch_id"].to_numpy()
            last = ids[-1]
            carry = pdf[ids == last]
            ready = pdf[ids != last]
            rows, (w0, w1) = _learn_frame(ready, w0, w1, step, iterations, tol)
            if rows:
                yield pd.DataFrame(rows, columns=_COLUMNS)
        if carry is not None and len(carry):
            rows, (w0, w1) = _learn_frame(carry, w0, w1, step, iterations, tol)
            yield pd.DataFrame(rows, columns=_COLUMNS)

    return run


_COLUMNS = ["batch_id", "w_lat", "w_lon", "n_rows", "iterations", "prev_w_lat", "prev_w_lon"]


def _learn_frame(pdf: pd.DataFrame, w0: float, w1: float, step, iterations, tol):
    rows = []
    if not len(pdf):
        return rows, (w0, w1)
    ids = pdf["batch_id"].to_numpy()
    cuts = np.flatnonzero(np.diff(ids)) + 1
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(ids)]])
    lat, lon, n, pos = (pdf[c].to_numpy(dtype=float).tolist() for c in ("group_lat", "group_lon", "n", "n_pos"))
    for s, e in zip(starts.tolist(), ends.tolist()):
        p0, p1 = w0, w1
        w0, w1, t = learn_batch(w0, w1, lat[s:e], lon[s:e], n[s:e], pos[s:e], step, iterations, tol)
        rows.append((int(ids[s]), w0, w1, int(sum(n[s:e])), t, p0, p1))
    return rows, (w0, w1)


def learn_online(reduced: DataFrame, start: tuple[float, float] = (0.0, 0.0), step: float = STEP,
                 iterations: int = ITERATIONS, tol: float = TOLERANCE,
                 rows_per_chunk: int = 2_000_000, work_dir: str | None = None,
                 out_path: str | None = None, large_batch: int = LARGE_BATCH) -> DataFrame:
    """Weights after every non-empty batch of `reduced` (see `reduce_batches`):
    batch_id, w_lat, w_lon, n_rows, iterations and the weights before the batch.

    The result is a table written to `out_path` (default: under `work_dir`, a
    new folder in the checkpoint root unless given), so its lineage is cut and
    later joins read it back. Rewriting the same input gives the same table.

    Batches are learned in order. Those of more than `large_batch` reduced rows are
    learned by all cores, one after another; the batches between them run in chunks, each
    in one task.
    """
    spark: SparkSession = reduced.sparkSession
    work = f"{work_dir or checkpoint_root(spark)}/online-{uuid.uuid4().hex[:12]}"
    out_path = out_path or f"{work}/weights"
    sizes = reduced.groupBy("batch_id").count()
    found = sizes.agg(F.sum("count").alias("n"), F.collect_list(F.when(F.col("count") > large_batch, F.col("batch_id"))).alias("large")).first()
    settings = (step, iterations, tol)
    if not found["n"]:
        spark.createDataFrame([], WEIGHTS_SCHEMA).write.mode("overwrite").parquet(out_path)
    elif not found["large"] and found["n"] <= rows_per_chunk:
        # One chunk: learn straight from the reduced rows, no staging copy.
        _learned_in_one_task(reduced, start, *settings).write.mode("overwrite").parquet(out_path)
    else:
        reduced.write.parquet(f"{work}/reduced")
        reduced, w, after, parts = spark.read.parquet(f"{work}/reduced"), start, None, []
        for large in [*sorted(found["large"]), None]:
            between = reduced if after is None else reduced.where(F.col("batch_id") > after)
            parts += _learn_in_chunks(between if large is None else between.where(F.col("batch_id") < large), w, settings,
                                      rows_per_chunk, f"{work}/part-{len(parts)}")
            w = latest_weights(spark.read.parquet(parts[-1]), w) if parts else w
            if large is not None:
                points = reduced.where(F.col("batch_id") == large)
                *reached, steps = learn_large_batch(points, *w, *settings)
                parts.append(f"{work}/part-{len(parts)}")
                points.groupBy("batch_id").agg(
                    F.lit(reached[0]).alias("w_lat"), F.lit(reached[1]).alias("w_lon"), F.sum("n").alias("n_rows"),
                    F.lit(steps).alias("iterations"), F.lit(w[0]).alias("prev_w_lat"), F.lit(w[1]).alias("prev_w_lon")).write.parquet(parts[-1])
                w, after = tuple(reached), large
        spark.read.schema(WEIGHTS_SCHEMA).parquet(*parts).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _learned_in_one_task(reduced: DataFrame, start: tuple[float, float], step: float, iterations: int, tol: float) -> DataFrame:
    ordered = reduced.coalesce(1).sortWithinPartitions("batch_id", "group_lat", "group_lon")
    return ordered.mapInPandas(_chunk_learner(start, step, iterations, tol), WEIGHTS_SCHEMA)


def _learn_in_chunks(reduced: DataFrame, w: tuple[float, float], settings: tuple, rows_per_chunk: int, path: str) -> list[str]:
    """Learn written rows chunk after chunk; the paths of their weights, in order."""
    spark = reduced.sparkSession
    n = reduced.count()
    if not n:
        return []
    # Range partitioning keeps every batch whole and the chunks in batch
    # order; empty ranges simply produce no folder.
    (reduced.repartitionByRange(math.ceil(n / rows_per_chunk), "batch_id").withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(f"{path}/reduced"))
    paths = []
    for k in sorted(r["chunk"] for r in spark.read.parquet(f"{path}/reduced").select("chunk").distinct().collect()):
        paths.append(f"{path}/learned-{k}")
        _learned_in_one_task(spark.read.parquet(f"{path}/reduced/chunk={k}"), w, *settings).write.parquet(paths[-1])
        w = latest_weights(spark.read.parquet(paths[-1]), w)
    return paths


def latest_weights(weights: DataFrame | None, default: tuple[float, float] = (0.0, 0.0)) -> tuple[float, float]:
    """Weights of the largest batch id in a weights table (only that row is read)."""
    if weights is None:
        return default
    row = weights.orderBy(F.col("batch_id").desc()).select("w_lat", "w_lon").first()
    return (float(row["w_lat"]), float(row["w_lon"])) if row else default


def predict_with_weights(points: DataFrame, weights: DataFrame, before: bool = False) -> DataFrame:
    """Adds `prediction`: 1.0 when w . x > 0 for the weights reached after the
    row's own batch (or before it, when `before` is set), else 0.0.

    The weights table has one row per batch (a written table, so counting it
    is cheap). Below `BROADCAST_WEIGHTS_LIMIT` rows it is broadcast, so no
    point is shuffled and a batch holding a third of all rows costs nothing
    extra; beyond it both sides are shuffled on batch_id and adaptive
    execution splits skewed partitions.
    """
    wl, wo = ("prev_w_lat", "prev_w_lon") if before else ("w_lat", "w_lon")
    side = weights.select("batch_id", F.col(wl).alias("_wl"), F.col(wo).alias("_wo"))
    if weights.count() <= BROADCAST_WEIGHTS_LIMIT:
        side = F.broadcast(side)
    joined = points.join(side, "batch_id", "left")
    margin = F.col("_wl") * F.col("group_lat") + F.col("_wo") * F.col("group_lon")
    return joined.withColumn("prediction", (F.coalesce(margin, F.lit(0.0)) > 0).cast("double")) \
        .drop("_wl", "_wo")


def batch_accuracy(predicted: DataFrame) -> DataFrame:
    """Per batch: rows, positives and predictions equal to the label."""
    return predicted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("n_positive"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_correct"))
