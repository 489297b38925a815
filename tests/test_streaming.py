"""Streaming jobs: restarts and replays neither lose nor repeat output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rsvplens.operators import messages as M
from rsvplens.operators import model as Mdl
from rsvplens.operators import online as O
from rsvplens.plans import streams
from rsvplens.sources.messages import TopicSource, read_messages
from rsvplens.streaming import archiver, learner, scorer
from rsvplens.streaming.runner import read_text_folders, run_id, run_to_end, write_text_folders

from .conftest import data_dir


@pytest.fixture(scope="module")
def live(spark):
    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/rsvp_messages.parquet")
    return msgs.cache()


def _stage(live, inbox, lo, hi):
    """Appends the messages whose 5-second batch lies in [lo, hi) as new files."""
    b = O.time_batch_id()
    live.filter((b >= lo) & (b < hi)).write.mode("append").parquet(inbox)


def _cuts(live):
    b = [r[0] for r in live.select(O.time_batch_id()).distinct().orderBy(1).collect()]
    return b[0], b[len(b) // 3], b[2 * len(b) // 3], b[-1] + 1


def test_archiver_restart_and_replay(spark, live, workdir):
    inbox, out, ckpt = f"{workdir}/inbox", f"{workdir}/out", f"{workdir}/ckpt"
    c0, c1, c2, c3 = _cuts(live)
    source = TopicSource("files", inbox)
    for lo, hi in ((c0, c1), (c1, c3)):
        _stage(live, inbox, lo, hi)
        run_to_end(archiver.start_archiver(read_messages(spark, source), out, ckpt, None))
    archived = spark.read.parquet(f"{out}/archive")
    want = M.parse_rsvp_records(live).filter(~F.col("corrupt")).select("partition", "offset")
    got = archived.select("partition", "offset")
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == M.quarantine_bad_messages(live).count()
    # Replaying a batch id (a crash after writing, before the commit) with the
    # same input leaves one copy of its rows.
    b = O.time_batch_id()
    first = live.filter((F.col("topic") == "rsvp.live") & (b >= c0) & (b < c1))
    before = sorted(tuple(r) for r in spark.read.parquet(f"{out}/archive").collect())
    archiver.archive_batch(first, 0, out, run=run_id(spark, ckpt))
    archiver.archive_batch(first, 0, out, run=run_id(spark, ckpt))
    after = sorted(tuple(r) for r in spark.read.parquet(f"{out}/archive").collect())
    assert after == before
    offsets = spark.read.parquet(f"{out}/offsets").collect()
    per_part = {}
    for r in sorted(offsets, key=lambda r: r["epoch"]):
        per_part.setdefault(r["partition"], []).append(r)
    assert sum(r["n_rows"] for r in offsets) == live.filter(F.col("topic") == "rsvp.live").count()


def test_streamed_scores_equal_batch_scores(spark, live, workdir):
    model = Mdl.ResponseModel(("group_lon", "group_lat"), (-0.004, 0.05), 0.2, 0.1, "m")
    inbox = f"{workdir}/inbox"
    live.write.parquet(inbox)
    q = scorer.start_scorer(read_messages(spark, TopicSource("files", inbox)), model,
                            f"{workdir}/scored", f"{workdir}/ckpt", None)
    run_to_end(q)
    schema = "partition int, offset bigint, group_city string, group_lat double, group_lon double, " \
             "response string, probability double, prediction double"
    streamed = spark.read.schema(schema).json(f"{workdir}/scored")
    batch = scorer.score_messages(live.filter(F.col("topic") == "rsvp.live"), model)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    # A second run with the same checkpoint finds nothing new to write.
    run_to_end(scorer.start_scorer(read_messages(spark, TopicSource("files", inbox)), model,
                                   f"{workdir}/scored", f"{workdir}/ckpt", None))
    assert spark.read.schema(schema).json(f"{workdir}/scored").count() == batch.count()


def test_learner_stop_and_restart_continue_the_weights(spark, live, workdir):
    inbox, state, ckpt = f"{workdir}/inbox", f"{workdir}/state", f"{workdir}/ckpt"
    c0, c1, c2, c3 = _cuts(live)
    for lo, hi in ((c0, c1), (c1, c2), (c2, c3)):
        _stage(live, inbox, lo, hi)
        run_to_end(learner.start_learner(read_messages(spark, TopicSource("files", inbox)), state, ckpt, None))
    streamed = {r["batch_id"]: r for r in learner.current_weights(spark, state).collect()}
    points = M.online_labeled_points(live).withColumn("batch_id", O.time_batch_id())
    batch = {r["batch_id"]: r for r in O.learn_online(O.reduce_batches(points), work_dir=f"{workdir}/b").collect()}
    assert streamed.keys() == batch.keys()
    for k, r in batch.items():
        assert abs(streamed[k]["w_lat"] - r["w_lat"]) < 1e-12 and streamed[k]["n_rows"] == r["n_rows"]
    predictions = learner.current_predictions(spark, state)
    assert predictions.count() == points.count()
    pairs = spark.read.text(f"{state}/pairs")
    assert pairs.count() == points.count()
    assert {r["value"] for r in pairs.collect()} <= {"(0.0,0.0)", "(0.0,1.0)", "(1.0,0.0)", "(1.0,1.0)"}
    rejects = spark.read.parquet(f"{state}/rejects")
    assert rejects.count() == M.online_rejects(live).count()


def test_learner_with_batches_split_across_micro_batches(spark, live, workdir):
    # Cutting by offset rather than time splits 5-second batches (timestamps
    # are not monotone in offset order, and partitions interleave in time).
    inbox, state, ckpt = f"{workdir}/inbox", f"{workdir}/state", f"{workdir}/ckpt"
    on_live = live.filter(F.col("topic") == "rsvp.live")
    cuts = on_live.approxQuantile("offset", [0.3, 0.7], 0.0)
    o = F.col("offset")
    for part in (on_live.filter(o < cuts[0]), on_live.filter((o >= cuts[0]) & (o < cuts[1])),
                 on_live.filter(o >= cuts[1])):
        part.write.mode("append").parquet(inbox)
        run_to_end(learner.start_learner(read_messages(spark, TopicSource("files", inbox)), state, ckpt, None))
    points = M.online_labeled_points(live).withColumn("batch_id", O.time_batch_id())
    batch = {r["batch_id"]: r for r in O.learn_online(O.reduce_batches(points), work_dir=f"{workdir}/b").collect()}
    streamed = {r["batch_id"]: r for r in learner.current_weights(spark, state).collect()}
    # Some batches were learned again by a later micro-batch.
    assert spark.read.parquet(f"{state}/weights").count() > len(streamed)
    assert streamed.keys() == batch.keys()
    for k, r in batch.items():
        assert abs(streamed[k]["w_lat"] - r["w_lat"]) < 1e-9 and abs(streamed[k]["w_lon"] - r["w_lon"]) < 1e-9
        assert streamed[k]["n_rows"] == r["n_rows"]
    predicted = learner.current_predictions(spark, state)
    assert predicted.count() == points.count() == predicted.select("partition", "offset").distinct().count()
    want = {(r["partition"], r["offset"]): r["prediction"]
            for r in O.predict_with_weights(points, O.learn_online(O.reduce_batches(points),
                                                                   work_dir=f"{workdir}/c")).collect()}
    assert {(r["partition"], r["offset"]): r["prediction"] for r in predicted.collect()} == want
    lines = spark.read.text(f"{state}/pairs")
    assert lines.count() == points.count()


def test_learner_goes_on_with_a_new_checkpoint(spark, live, workdir):
    # The second run reads everything again from the start, the third only what is new.
    state = f"{workdir}/state"
    on_live = live.filter(F.col("topic") == "rsvp.live")
    cuts = on_live.approxQuantile("offset", [0.4, 0.7], 0.0)
    o = F.col("offset")
    for run, part in enumerate((o < cuts[0], o < cuts[1], o >= cuts[1])):
        on_live.filter(part).write.parquet(f"{workdir}/inbox{run}")
        stream = read_messages(spark, TopicSource("files", f"{workdir}/inbox{run}"))
        run_to_end(learner.start_learner(stream, state, f"{workdir}/checkpoint{run}", None))
    points = M.online_labeled_points(live).withColumn("batch_id", O.time_batch_id())
    batch = {r["batch_id"]: r for r in O.learn_online(O.reduce_batches(points), work_dir=f"{workdir}/b").collect()}
    streamed = {r["batch_id"]: r for r in learner.current_weights(spark, state).collect()}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k]["w_lat"] - r["w_lat"]) < 1e-9 and streamed[k]["n_rows"] == r["n_rows"] for k, r in batch.items())
    assert learner.current_predictions(spark, state).count() == points.count() == spark.read.text(f"{state}/pairs").count()


@pytest.mark.parametrize("mounted", [True, False])
def test_text_folders_are_replaced_one_by_one(spark, workdir, mounted):
    # The second root is the same kind of folder, by a path that only Hadoop's file systems know.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.texts.link./here", f"file://{workdir}")
    root = f"{workdir}/pairs" if mounted else "viewfs://texts/here/pairs"
    schema = "batch_id long, line string"
    write_text_folders(spark.createDataFrame([(n % 40 - 3, f"{n}") for n in range(200)], schema), root)
    write_text_folders(spark.createDataFrame([(-3, "ä"), (5, "x"), (5, "x"), (90, "new")], schema), root)
    want = [(n % 40 - 3, f"{n}") for n in range(200) if n % 40 - 3 not in (-3, 5)] + [(-3, "ä"), (5, "x"), (5, "x"), (90, "new")]
    assert sorted(map(tuple, read_text_folders(spark, root, "batch_id").collect())) == sorted(want)
    assert sorted(map(tuple, spark.read.text(root).select("batch_id", "value").collect())) == sorted(want)
    if mounted:
        # One plain file a folder, with no checksum file beside it.
        assert {tuple(os.listdir(f"{root}/batch_id={n}")) for n in [*range(-3, 37), 90]} == {("lines.txt",)}


def test_the_learner_writes_one_plain_file_for_each_batch(spark, live, workdir):
    learner.learn_micro_batch(live.filter("topic = 'rsvp.live'"), 0, workdir)
    folders = [name for name in os.listdir(f"{workdir}/pairs") if name.startswith("batch_id=")]
    assert len(folders) == learner.current_weights(spark, workdir).count()
    assert {tuple(os.listdir(f"{workdir}/pairs/{name}")) for name in folders} == {("lines.txt",)}


def test_going_back_reads_only_what_reached_the_batch(spark, workdir):
    reached = [None, 3, 3, 8, 9, 9, 12, 20, 20, 21]
    for epoch, last in enumerate(reached):
        (spark.createDataFrame([(0.0, 0.0, last)], learner.POINTER_SCHEMA).coalesce(1)
         .write.parquet(f"{workdir}/latest/epoch={epoch}"))
    for batch in range(22):
        want = next(e for e, last in enumerate(reached) if last is not None and last >= batch)
        assert learner._first_reaching(spark, workdir, len(reached) - 1, batch) == want


def test_no_usable_message_gives_no_pairs(spark, live, workdir):
    live.where("topic = 'rsvp.live'").limit(5).withColumn("value", F.lit(b"nonsense")).write.parquet(f"{workdir}/rsvp_messages.parquet")
    pairs = streams.prediction_pairs_text(spark, workdir)
    assert pairs.dtypes == [("batch_id", "bigint"), ("line", "string")] and pairs.collect() == []
