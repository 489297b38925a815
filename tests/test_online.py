"""The online learner against the row-by-row recurrence."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from rsvplens.operators import messages as M
from rsvplens.operators import online as O

from . import brute
from .conftest import data_dir


def _points(spark, scale):
    msgs = spark.read.parquet(f"{data_dir(scale)}/rsvp_messages.parquet")
    return M.online_labeled_points(msgs).withColumn("batch_id", O.time_batch_id())


def _brute(points_rows, start=(0.0, 0.0), step=0.1):
    batches = collections.defaultdict(list)
    for r in points_rows:
        batches[r["batch_id"]].append((r["label"], r["group_lat"], r["group_lon"]))
    ids = sorted(batches)
    return dict(zip(ids, brute.online_weights([batches[b] for b in ids], start, step)))


@pytest.mark.parametrize("chunk_rows, large_batch", [(2_000_000, 100_000), (120, 100_000), (150, 2)])
def test_weights_match_row_by_row_recurrence(spark, workdir, chunk_rows, large_batch):
    points = _points(spark, "sf0.001")
    rows = points.collect()
    want = _brute(rows)
    got = O.learn_online(O.reduce_batches(points), rows_per_chunk=chunk_rows, work_dir=workdir, large_batch=large_batch).collect()
    assert len(got) == len(want)
    prev = (0.0, 0.0)
    for r in sorted(got, key=lambda r: r["batch_id"]):
        w0, w1, n, t = want[r["batch_id"]]
        assert abs(r["w_lat"] - w0) < 1e-9 and abs(r["w_lon"] - w1) < 1e-9
        assert r["n_rows"] == n and r["iterations"] == t
        assert (r["prev_w_lat"], r["prev_w_lon"]) == prev
        prev = (r["w_lat"], r["w_lon"])


def test_large_batches_and_start_weights(spark, workdir):
    # Coarse one-day batches put hundreds of rows in each batch. With raw
    # degrees and step 0.1 such batches oscillate chaotically, so that any two
    # summation orders drift apart; a smaller step keeps the comparison stable.
    points = _points(spark, "odd").withColumn("batch_id", F.floor(F.unix_millis("timestamp") / 86_400_000))
    want = _brute(points.collect(), start=(0.01, -0.02), step=0.001)
    got = O.learn_online(O.reduce_batches(points), start=(0.01, -0.02), step=0.001, work_dir=workdir).collect()
    assert len(got) == len(want)
    for r in got:
        w0, w1, n, t = want[r["batch_id"]]
        assert abs(r["w_lat"] - w0) < 1e-9 and abs(r["w_lon"] - w1) < 1e-9 and r["n_rows"] == n


@pytest.mark.parametrize("start", [(0.0, 0.0), (0.5, -0.2), (9.0, 9.0), (-9.0, -9.0)])
def test_margins_beyond_the_reach_of_the_sigmoid(start):
    # Margins from the last two starts go beyond 700 in both directions, where exp overflows.
    batch = [(float(n % 3 > 0), 90.0 - 13 * n, 7.0 * n - 30) for n in range(14)]
    want = brute.online_weights([batch], start, 0.1)[0]
    lat, lon, label = ([row[k] for row in batch] for k in (1, 2, 0))
    w0, w1, steps = O.learn_batch(*start, lat, lon, [1.0] * len(batch), label)
    assert (w0, w1, steps) == (pytest.approx(want[0], abs=1e-9), pytest.approx(want[1], abs=1e-9), want[3])


def test_sure_answers_need_no_exponential(monkeypatch):
    # Every margin is so large that its sigmoid is 1 or 0, which is also its label.
    monkeypatch.setattr(O.math, "exp", None)
    assert O.learn_batch(9.0, 9.0, [50.0, -50.0], [40.0, -40.0], [2.0, 1.0], [2.0, 0.0]) == (9.0, 9.0, 2)


def test_no_points_gives_no_batches(spark, workdir):
    points = _points(spark, "sf0.001").filter(F.lit(False))
    assert O.learn_online(O.reduce_batches(points), work_dir=workdir).count() == 0


def test_predictions_after_and_before_the_batch(spark, workdir):
    points = _points(spark, "sf0.001")
    weights = O.learn_online(O.reduce_batches(points), work_dir=workdir)
    w = {r["batch_id"]: r for r in weights.collect()}
    for before, (a, b) in ((False, ("w_lat", "w_lon")), (True, ("prev_w_lat", "prev_w_lon"))):
        for r in O.predict_with_weights(points, weights, before).collect():
            m = w[r["batch_id"]][a] * r["group_lat"] + w[r["batch_id"]][b] * r["group_lon"]
            assert r["prediction"] == (1.0 if m > 0 else 0.0)
    acc = O.batch_accuracy(O.predict_with_weights(points, weights)).collect()
    assert sum(r["n_rows"] for r in acc) == points.count()


def test_backfill_from_archive_against_brute_force(spark):
    import json

    import pyarrow.parquet as pq

    from rsvplens.plans import online as plans_online
    folder = data_dir("sf0.001")
    batches = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/rsvp_archive.parquet").to_pylist():
        d = json.loads(r["doc"])
        g = d.get("group")
        if not isinstance(g, dict):
            continue
        lat, lon = brute.coordinate(g.get("group_lat")), brute.coordinate(g.get("group_lon"))
        if lat is None or lon is None:
            continue
        b = int(r["_id"][:8], 16) // 5
        batches[b].append((1.0 if d.get("response") == "yes" else 0.0, lat, lon))
    ids = sorted(batches)
    want = dict(zip(ids, brute.online_weights([batches[b] for b in ids])))
    got = {r["batch_id"]: r for r in plans_online.online_backfill_from_archive(spark, folder).collect()}
    assert got.keys() == want.keys()
    for b, (w0, w1, n, t) in want.items():
        r = got[b]
        assert abs(r["w_lat"] - w0) < 1e-9 and abs(r["w_lon"] - w1) < 1e-9
        assert r["n_rows"] == n and r["iterations"] == t
