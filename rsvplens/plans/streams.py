"""Streaming jobs run to completion over a folder of envelope files.

Each job reads the message table as a stream (a folder source standing in for
the topic), runs with an available-now trigger into a fresh folder under the
checkpoint root, and returns what its sinks hold. Live deployments start the
same queries with the processing-time intervals of the `streaming` modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import headcount as H
from ..operators import messages as M
from ..operators import model as Mdl
from ..operators import online as O
from ..operators import positions as Pos
from ..operators import trends as Tr
from ..schema import ARCHIVE, LIVE_TOPIC
from ..session import scratch_path
from ..sources.messages import TopicSource, read_messages
from ..streaming import archiver, headcount, learner, scorer, trends
from ..streaming.runner import read_text_folders, run_to_end, with_trigger
from ..sources.archive import DocumentStore, load_archive
from ..sources.tables import named_tables
from . import common, training

MESSAGES_FILE = "rsvp_messages.parquet"
ARCHIVE_FILE = "rsvp_archive.parquet"


def topic_source(folder: str, topic: str = LIVE_TOPIC, max_per_trigger: int | None = None,
                 starting: str | dict = "earliest") -> TopicSource:
    """The message table in `folder` as a stream source of one topic."""
    return TopicSource("files", folder, topic=topic, pattern=MESSAGES_FILE, max_per_trigger=max_per_trigger,
                       starting=starting)


def read_live_topic(spark: SparkSession, folder: str, topic: str = LIVE_TOPIC) -> DataFrame:
    """The topic's envelope rows, streamed from the earliest offset into a
    Parquet sink and read back unchanged."""
    work = scratch_path(spark, "topic")
    stream = read_messages(spark, topic_source(folder, topic))
    writer = (stream.writeStream.format("parquet").option("path", f"{work}/rows")
              .option("checkpointLocation", f"{work}/checkpoint"))
    run_to_end(with_trigger(writer, None).start())
    return spark.read.parquet(f"{work}/rows")


def _run_archiver(spark: SparkSession, folder: str, commit_group: str | None = None,
                  resume_group: str | None = None, store: DocumentStore | None = None) -> str:
    work = scratch_path(spark, "archiver")
    starting = Pos.starting_offsets(common.commits(spark, folder), resume_group) if resume_group else "earliest"
    stream = read_messages(spark, topic_source(folder, starting=starting))
    run_to_end(archiver.start_archiver(stream, work, f"{work}/checkpoint", None, commit_group, store=store))
    return work


def archive_rsvp_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed live messages appended to the archive: partition, offset, doc."""
    work = _run_archiver(spark, folder)
    return spark.read.parquet(f"{work}/archive").select("partition", "offset", "doc")


def offset_ranges_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The archiver's audit: offset range read per micro-batch and partition."""
    work = _run_archiver(spark, folder)
    return spark.read.parquet(f"{work}/offsets").select(
        F.col("epoch").cast("bigint").alias("batch_id"), "topic", "partition", "from_offset",
        "until_offset", "n_rows")


def resume_archive_from_commits(spark: SparkSession, folder: str, group: str = "rsvp-archiver") -> DataFrame:
    """The archiver restarted from `group`'s committed positions; it commits
    its own positions after every written batch."""
    work = _run_archiver(spark, folder, commit_group=group, resume_group=group)
    return spark.read.parquet(f"{work}/archive").select("partition", "offset", "doc")


def commit_archiver_progress(spark: SparkSession, folder: str, group: str = "rsvp-archiver") -> DataFrame:
    """Run the archiver from `group`'s committed positions to the end of the topic,
    stopping half way and starting again with a new checkpoint from the commits.

    One row per partition: where it started, the position committed now, and how
    many messages were archived and quarantined."""
    work = scratch_path(spark, "archiver")
    store, live = f"{work}/store", common.messages(spark, folder).filter(F.col("topic") == LIVE_TOPIC)
    common.commits(spark, folder).write.parquet(f"{store}/run=earlier/epoch=0")
    own = Pos.latest_commits(spark.read.parquet(store), group=group).select("partition", "position")
    start = common.materialize(live.groupBy("partition").agg(F.min("offset").alias("least")).join(own, "partition", "left")
                               .select("partition", F.coalesce("position", "least").alias("start_offset")), name="start")
    half = live.join(start, "partition").filter("offset >= start_offset").select(F.percentile_approx("offset", 0.5)).first()[0]
    for k, part in enumerate((F.col("offset") < F.lit(half), F.lit(True))):
        commits = spark.read.parquet(store)
        last = commits.filter(F.col("consumer_group") == group).agg(F.max("committed_at")).first()[0]
        stream = Pos.unread_messages(read_messages(spark, topic_source(folder)), commits, group).filter(F.coalesce(part, F.lit(False)))
        run_to_end(archiver.start_archiver(stream, work, f"{work}/checkpoint-{k}", None, group, store, last))
    count = lambda name: spark.read.parquet(f"{work}/{name}").groupBy("partition").agg(F.count("*").alias(f"n_{name}"))
    now = Pos.latest_commits(spark.read.parquet(store), group=group).select("partition", "position")
    rows = start.join(now, "partition", "left").join(count("archive"), "partition", "left").join(count("quarantine"), "partition", "left")
    return rows.select("partition", "start_offset", F.coalesce("position", "start_offset").alias("position"),
                       F.coalesce("n_archive", F.lit(0)).cast("bigint").alias("n_archived"),
                       F.coalesce("n_quarantine", F.lit(0)).cast("bigint").alias("n_quarantined"))


def train_on_archived_topic(spark: SparkSession, folder: str, model_path: str | None = None,
                            store: DocumentStore | None = None) -> DataFrame:
    """Archive the live topic, in a document `store` too if one is given, then train,
    evaluate and save the response model on exactly that archive."""
    archive = load_archive(spark, f"{_run_archiver(spark, folder, store=store)}/archive")
    fitted = training.train_and_evaluate(archive, model_path or scratch_path(spark, "model"))
    return fitted.select(F.lit(archive.count()).cast("bigint").alias("archived"), "train_rows", "test_rows", "coef_lat",
                         "coef_lon", "intercept", "auc")


def event_headcount(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """People expected at each event, from everyone's latest answer in the archive and the live topic,
    which are counted as one stream."""
    out = out_dir or scratch_path(spark, "headcount")
    fields = {"event": ["eventID", "time"], "guests": None, "m_time": None, "response": None, "rsvp_id": None}
    documents = spark.readStream.schema(ARCHIVE).parquet(named_tables(folder, ARCHIVE_FILE))
    stored = H.answers(A.parse_documents(documents, A.record_subset(fields)), live=False)
    live = H.answers(M.parse_rsvp_records(read_messages(spark, topic_source(folder))), live=True)
    run_to_end(headcount.start_headcount(stored.unionByName(live), out, None))
    return headcount.current_headcounts(spark, out)


def trending_topics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Day by day, the group topics that draw a larger share of the yes answers than in the week
    before, from the archive and the live topic, which are counted as one stream."""
    out = out_dir or scratch_path(spark, "topic-counts")
    stored = spark.readStream.schema(ARCHIVE).parquet(named_tables(folder, ARCHIVE_FILE)).select("doc")
    live = M.live_documents(read_messages(spark, topic_source(folder)))
    run_to_end(trends.start_topic_counts(Tr.topic_answers(stored.unionByName(live)), out, None))
    return trends.current_trends(spark, out)


def _newest_model(spark: SparkSession, folder: str) -> Mdl.ResponseModel:
    return Mdl.select_registry_model(common.registry(spark, folder))


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    schema = ("partition int, offset bigint, group_city string, group_lat double, group_lon double, "
              "response string, probability double, prediction double")
    return spark.read.schema(schema).json(path).select(*scorer.SCORED_COLUMNS)


def _run_scorer(spark: SparkSession, folder: str, require_complete: bool) -> DataFrame:
    work = scratch_path(spark, "scorer")
    stream = read_messages(spark, topic_source(folder))
    run_to_end(scorer.start_scorer(stream, _newest_model(spark, folder), f"{work}/scored",
                                   f"{work}/checkpoint", None, require_complete))
    return read_scored(spark, f"{work}/scored")


def score_rsvp_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Complete live records scored by the newest saved model, as JSON files."""
    return _run_scorer(spark, folder, True)


def score_stream_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """As `score_rsvp_stream` without the whole-record completeness filter."""
    return _run_scorer(spark, folder, False)


def resume_scoring_from_commits(spark: SparkSession, folder: str, group: str = "rsvp-scorer") -> DataFrame:
    """Scoring restarted from `group`'s committed positions, committing anew."""
    work = scratch_path(spark, "scorer")
    starting = Pos.starting_offsets(common.commits(spark, folder), group)
    stream = read_messages(spark, topic_source(folder, starting=starting))
    run_to_end(scorer.start_committing_scorer(stream, _newest_model(spark, folder), work,
                                              f"{work}/checkpoint", group, None))
    return read_scored(spark, f"{work}/scored")


def _run_learner(spark: SparkSession, folder: str) -> str:
    work = scratch_path(spark, "learner")
    stream = read_messages(spark, topic_source(folder))
    run_to_end(learner.start_learner(stream, work, f"{work}/checkpoint", None))
    return work


def online_learn_and_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable live message with its 5-second batch, label and the class
    predicted by the weights reached after its batch."""
    work = _run_learner(spark, folder)
    return learner.current_predictions(spark, work).select("partition", "offset", "batch_id", "label",
                                                           "prediction")


def prediction_pairs_text(spark: SparkSession, folder: str) -> DataFrame:
    """The learner's '(label,prediction)' lines, one text folder per batch."""
    work = _run_learner(spark, folder)
    return read_text_folders(spark, f"{work}/pairs", "batch_id")


def resume_online_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The learner stopped after the batches before a 5-second boundary in the
    middle of the feed and restarted on the rest with the same checkpoint; the
    stored weights continue as if it had never stopped."""
    work = scratch_path(spark, "learner")
    inbox = f"{work}/inbox"
    live = common.messages(spark, folder).filter(F.col("topic") == LIVE_TOPIC)
    batch = O.time_batch_id("timestamp")
    cut = live.select(F.percentile_approx(batch, 0.5).alias("b")).first()["b"]
    cut = int(cut) if cut is not None else 0
    source = TopicSource("files", inbox)
    for part in (live.filter(batch < cut), live.filter(batch >= cut)):
        part.write.mode("append").parquet(inbox)
        stream = read_messages(spark, source)
        run_to_end(learner.start_learner(stream, work, f"{work}/checkpoint", None))
    weights = learner.current_weights(spark, work)
    return weights.select("batch_id", "w_lat", "w_lon", "n_rows", "iterations")


# Result SQL (DuckDB): the topic read from its earliest offset is the
# table's rows of that topic, unchanged.
LIVE_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM rsvp_messages WHERE topic = 'rsvp.live'
"""
