"""Sources and sinks round trips, and the shape of the physical plans."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rsvplens.operators import archive as A
from rsvplens.operators import messages as M
from rsvplens.sources.archive import load_archive, load_archive_records
from rsvplens.sources.messages import TopicSource, as_messages, publish_messages, read_messages

from .conftest import data_dir


def test_publish_then_read_back_keeps_payloads(spark, workdir):
    archive = spark.read.parquet(f"{data_dir('sf0.001')}/rsvp_archive.parquet")
    msgs = as_messages(archive, "doc", "rsvp.replay")
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    target = f"{workdir}/topic"
    enveloped = archive.select("doc", F.monotonically_increasing_id().alias("offset"))
    publish_messages(enveloped, "doc", "rsvp.replay", "files", target)
    back = spark.read.parquet(target)
    docs = sorted(r["doc"] for r in archive.collect())
    assert sorted(bytes(r["value"]).decode("utf-8") for r in back.collect()) == docs


def test_read_messages_from_offsets(spark, workdir):
    folder = data_dir("sf0.001")
    source = TopicSource("files", folder, pattern="rsvp_messages.parquet")
    all_live = read_messages(spark, source, streaming=False)
    assert all_live.filter(F.col("topic") != "rsvp.live").count() == 0
    firsts = {r["partition"]: r["o"] for r in all_live.groupBy("partition").agg(F.min("offset").alias("o")).collect()}
    starts = {p: o + 10 for p, o in firsts.items()}
    later = read_messages(spark, TopicSource("files", folder, pattern="rsvp_messages.parquet", starting=starts),
                          streaming=False)
    assert later.count() == all_live.count() - 10 * len(starts)
    with pytest.raises(ValueError):
        read_messages(spark, TopicSource("files", folder, starting="latest"))


def test_kafka_starting_offsets_option():
    import json as _json
    from rsvplens.sources.messages import _kafka_offsets
    assert _json.loads(_kafka_offsets("rsvp.live", {0: 5, 3: 12})) == {"rsvp.live": {"0": 5, "3": 12}}
    assert _kafka_offsets("rsvp.live", "earliest") == "earliest"


def test_load_archive_from_json_lines(spark, workdir):
    # Made-up store exports: one id as an ObjectId wrapper, one as plain text.
    with open(f"{workdir}/part.json", "w") as f:
        f.write(json.dumps({"_id": {"$oid": "6a4497cba15e000003000000"}, "rsvp_id": 5, "response": "yes"}) + "\n")
        f.write(json.dumps({"_id": "abc", "rsvp_id": 6}) + "\n")
    rows = load_archive_records(spark, workdir, "json").select("_id", "rsvp_id", "response").collect()
    assert sorted(tuple(r) for r in rows) == [("6a4497cba15e000003000000", 5, "yes"), ("abc", 6, None)]
    assert load_archive(spark, f"{data_dir('sf0.001')}/rsvp_archive.parquet").columns == ["_id", "doc"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("op", [M.decode_payloads, M.quarantine_bad_messages, M.parse_rsvp_records,
                                M.validate_record_fields, M.extract_feature_paths,
                                M.online_labeled_points, M.online_rejects])
def test_message_operators_stay_in_the_jvm(spark, op):
    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/rsvp_messages.parquet")
    plan = _plan(op(msgs))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EqualTo(topic,rsvp.live)" in plan
    assert "key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_training_table_parses_each_document_once(spark):
    archive = spark.read.parquet(f"{data_dir('sf0.001')}/rsvp_archive.parquet")
    plan = _plan(A.build_training_table(archive))
    assert plan.count("from_json") == 1
    assert "EvalPython" not in plan


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_groupings_combine_map_side(spark):
    from rsvplens.operators import state as St
    from rsvplens.plans import insights
    folder = data_dir("sf0.001")
    archive = spark.read.parquet(f"{folder}/rsvp_archive.parquet")
    msgs = spark.read.parquet(f"{folder}/rsvp_messages.parquet")
    plans = {
        "dedupe": _physical(A.dedupe_archive_documents(archive)),
        "schema": _physical(A.infer_archive_schema(archive)),
        "profile": _physical(A.profile_response_values(archive)),
        "state": _physical(St.merge_rsvp_state(A.load_archive_typed(archive), M.parse_rsvp_records(msgs))),
        "groups": _physical(insights.group_response_rates(spark, folder)),
    }
    for name, plan in plans.items():
        assert "partial_" in plan, name


def test_dedupe_of_a_hot_document(spark):
    # Made-up archive where one document is a third of all rows.
    hot = '{"rsvp_id": 1, "response": "yes"}'
    rows = [(f"{i:024d}", hot if i % 3 == 0 else f'{{"rsvp_id": {i}}}') for i in range(3000)]
    df = spark.createDataFrame(rows, "_id string, doc string").repartition(8)
    got = {r["_id"]: r["copies"] for r in A.dedupe_archive_documents(df).collect()}
    assert got[f"{0:024d}"] == 1000 and len(got) == 2001 and sum(got.values()) == 3000
