"""Restarts, replays and odd values: nothing lost, nothing twice, nothing unreadable."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rsvplens.operators import archive as A
from rsvplens.operators import messages as M
from rsvplens.operators import online as O
from rsvplens.plans import streams
from rsvplens.sources.messages import TopicSource, publish_messages, read_messages
from rsvplens.streaming import archiver, learner
from rsvplens.streaming.runner import run_to_end
from tests.conftest import data_dir
from rsvplens.operators import positions as Pos

NOON = datetime.datetime(2026, 10, 1, 12)
ENVELOPE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def envelope(spark, payloads, start=0, seconds=0):
    """Made-up messages, one a second."""
    rows = [("rsvp.live", 0, start + i, NOON + datetime.timedelta(seconds=seconds + i), p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_new_checkpoint_keeps_the_earlier_archive(spark, workdir):
    documents = spark.createDataFrame([(f'{{"rsvp_id":{i}}}',) for i in range(40)], "doc string")
    for k in range(2):
        publish_messages(documents, "doc", "rsvp.live", "files", f"{workdir}/topic-{k}")
        stream = read_messages(spark, TopicSource("files", f"{workdir}/topic-{k}"))
        run_to_end(archiver.start_archiver(stream, f"{workdir}/out", f"{workdir}/checkpoint-{k}", None, "g"))
    assert spark.read.parquet(f"{workdir}/out/archive").count() == 80
    assert spark.read.parquet(f"{workdir}/out/commits").select("run").distinct().count() == 2


def test_published_folder_is_a_topic(spark, workdir):
    documents = spark.createDataFrame([(str(i),) for i in range(50)], "doc string").repartition(3)
    for _ in range(2):
        publish_messages(documents, "doc", "t", "files", f"{workdir}/topic")
    rows = spark.read.parquet(f"{workdir}/topic")
    assert rows.select("partition", "offset").distinct().count() == rows.count() == 100
    assert rows.filter("timestamp is null or partition is null or offset is null").count() == 0


def test_archiver_commits_where_it_restarts(spark):
    folder = data_dir("sf0.001")
    live = spark.read.parquet(f"{folder}/rsvp_messages.parquet").filter("topic = 'rsvp.live'")
    ends = {r[0]: r[1] for r in live.groupBy("partition").agg(F.max("offset") + 1).collect()}
    resumed = {r[0]: r[1] for r in streams.resume_archive_from_commits(spark, folder).groupBy("partition").count().collect()}
    for r in streams.commit_archiver_progress(spark, folder).collect():
        unread = live.filter((F.col("partition") == r["partition"]) & (F.col("offset") >= r["start_offset"])).count()
        assert r["n_archived"] == resumed.get(r["partition"], 0) and r["n_archived"] + r["n_quarantined"] == unread
        assert r["position"] == (ends.pop(r["partition"]) if unread else r["start_offset"])
    assert not ends


def test_training_reads_what_was_archived(spark):
    folder = data_dir("sf0.001")
    row = streams.train_on_archived_topic(spark, folder).first()
    assert row["archived"] == streams.archive_rsvp_stream(spark, folder).count() and 0 < row["auc"] < 1


def test_batch_of_rejects_leaves_weights_readable(spark, workdir):
    good = '{"response":"yes","group":{"group_lat":1.5,"group_lon":2.0}}'
    for epoch, payloads in enumerate(([good] * 3, ["{}", "nonsense"], [good] * 2)):
        learner.learn_micro_batch(envelope(spark, payloads, 10 * epoch, 20 * epoch), epoch, workdir)
    weights = learner.current_weights(spark, workdir)
    assert weights.agg(F.sum("n_rows")).first()[0] == 5


@pytest.mark.parametrize("size", [15, 16, 17])
def test_rewritten_weights_replace_earlier_ones(spark, workdir, size):
    points = spark.createDataFrame([(b, 0.1 * i, 0.2 * i, i % 2) for b in range(6) for i in range(size)],
                                   "batch_id long, group_lat double, group_lon double, label int")
    tables = [O.learn_online(O.reduce_batches(points), rows_per_chunk=n, work_dir=workdir, out_path=f"{workdir}/w").orderBy("batch_id").collect()
              for n in (2 * size, 1000)]
    assert len(tables[0]) == 6 and tables[0] == tables[1]


def test_odd_values_read_as_json_means_them(spark):
    rows = ['{"a":1,"a":2}', '{"response":{"z":1,"a":12345678901234567890123456789012345678901234567890}}',
            '{"group":{"group_lat":"12.5\\n","group_lon":1e400}}', '{"group":{"group_lat":"12.5","group_lon":3}}']
    messages = envelope(spark, rows)
    assert M.quarantine_bad_messages(messages).count() == 0
    got = {r["offset"]: (r["response"], r["group_lat"], r["group_lon"]) for r in M.extract_feature_paths(messages).collect()}
    assert got[1][0] == rows[1][12:-1]
    assert got[2][1:] == (None, None) and got[3][1:] == (12.5, 3.0)
    stored = spark.createDataFrame([("1", '{"n":100,"s":"1.0"}'), ("2", '{"s":"1.0","n":1e2}'), ("3", '{"n":100,"s":"1"}')], "_id string, doc string")
    assert sorted((r["_id"], r["copies"]) for r in A.dedupe_archive_documents(stored).collect()) == [("1", 2), ("3", 1)]


def test_resumed_jobs_read_what_is_unread_and_skip_the_rest_in_the_scan(spark, capsys):
    folder = data_dir("sf0.001")
    commits = spark.read.parquet(f"{folder}/consumer_commits.parquet")
    starts = Pos.starting_offsets(commits, "rsvp-archiver")
    got = read_messages(spark, streams.topic_source(folder, starting=starts), streaming=False)
    want = Pos.unread_messages(read_messages(spark, streams.topic_source(folder), streaming=False), commits, "rsvp-archiver")
    places = [{(r["partition"], r["offset"]) for r in df.select("partition", "offset").collect()} for df in (got, want)]
    assert starts and places[0] == places[1] != set()
    got.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.split("\n") if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(offset" in pushed
