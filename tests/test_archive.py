"""Archive operators: schema inference, deduplication, feature split laws."""

from __future__ import annotations

import collections
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rsvplens.operators import archive as A

from .conftest import data_dir


def _archive_rows(scale):
    return pq.read_table(f"{data_dir(scale)}/rsvp_archive.parquet").to_pylist()


def _schema_brute(rows):
    kinds = collections.defaultdict(set)
    docs = collections.defaultdict(set)

    def walk(x, path, _id):
        if isinstance(x, dict):
            for k, v in x.items():
                walk(v, k if path == "" else f"{path}.{k}", _id)
        elif isinstance(x, list):
            for v in x:
                walk(v, path + "[]", _id)
        else:
            if x is None:
                kinds[path].add("null")
                return
            kinds[path].add("boolean" if isinstance(x, bool) else "int" if isinstance(x, int)
                            else "frac" if isinstance(x, float) else "string")
            docs[path].add(_id)

    for r in rows:
        walk(json.loads(r["doc"]), "", r["_id"])
    out = {}
    for path, ks in kinds.items():
        ks = ks - {"null"}
        if not ks:
            t = "null"
        elif ks <= {"int", "frac"}:
            t = "double" if "frac" in ks else "bigint"
        elif len(ks) == 1:
            t = ks.pop()
        else:
            t = "string"
        out[path] = (t, len(docs[path]))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_infer_schema_against_brute_force(spark, scale):
    archive = spark.read.parquet(f"{data_dir(scale)}/rsvp_archive.parquet")
    got = {r["path"]: (r["type"], r["docs"]) for r in A.infer_archive_schema(archive).collect()}
    assert got == _schema_brute(_archive_rows(scale))


def test_infer_schema_mixed_made_up_documents(spark):
    # Made-up documents mixing types at the same paths.
    docs = [("a", '{"x": 1, "y": [1, 2.5], "z": null, "w": {"v": true}, "m": [[1], ["s"]]}'),
            ("b", '{"x": 2, "y": [3], "z": null, "w": {"v": "t"}, "n": [], "Response": 1}'),
            ("c", '{"x": 1.0, "w": 5}')]
    df = spark.createDataFrame(docs, "_id string, doc string")
    got = {r["path"]: (r["type"], r["docs"]) for r in A.infer_archive_schema(df).collect()}
    assert got == _schema_brute([{"_id": i, "doc": d} for i, d in docs])
    assert got["x"] == ("double", 3) and got["z"] == ("null", 0) and got["w.v"] == ("string", 2)
    assert got["w"] == ("bigint", 1) and "n" not in got and got["m[][]"] == ("string", 1)


def _canonical(doc: str) -> str:
    def norm(o):
        if isinstance(o, dict):
            return {k: norm(v) for k, v in o.items()}
        if isinstance(o, list):
            return [norm(v) for v in o]
        if isinstance(o, Decimal):
            return str(o.normalize())
        return o
    return json.dumps(norm(json.loads(doc, parse_float=Decimal, parse_int=Decimal)), sort_keys=True)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_dedupe_against_brute_force(spark, scale):
    rows = _archive_rows(scale)
    classes = collections.defaultdict(list)
    for r in rows:
        classes[_canonical(r["doc"])].append(r["_id"])
    want = {min(ids): len(ids) for ids in classes.values()}
    archive = spark.read.parquet(f"{data_dir(scale)}/rsvp_archive.parquet")
    got = A.dedupe_archive_documents(archive).collect()
    assert {r["_id"]: r["copies"] for r in got} == want
    by_id = {r["_id"]: r["doc"] for r in rows}
    assert all(r["doc"] == by_id[r["_id"]] for r in got)


def test_dedupe_ignores_layout_key_order_and_escapes(spark):
    # Made-up copies of one document in different layouts, plus a revision.
    docs = [("03", '{"a": 1, "b": "caf\\u00e9", "c": [1, 2.5]}'),
            ("01", '{"b":"café","a":1,"c":[1,2.5]}'),
            ("02", '{\n "c": [1, 2.50],\n "a": 1.0, "b": "caf\\u00e9"}'),
            ("04", '{"a": 1, "b": "Café", "c": [1, 2.5]}'),
            ("05", '{"a": 1, "b": "café", "c": [2.5, 1]}')]
    df = spark.createDataFrame(docs, "_id string, doc string")
    got = {r["_id"]: r["copies"] for r in A.dedupe_archive_documents(df).collect()}
    assert got == {"01": 3, "04": 1, "05": 1}


def test_split_laws(spark):
    archive = spark.read.parquet(f"{data_dir('odd')}/rsvp_archive.parquet")
    feats = A.build_training_table(archive)
    split = A.split_train_test(feats)
    rows = split.collect()
    assert len(rows) == feats.count()
    assert {r["split"] for r in rows} <= {"train", "test"}
    by_id = collections.defaultdict(set)
    for r in rows:
        by_id[r["rsvp_id"]].add(r["split"])
        assert (r["bucket"] is None and r["split"] == "test") or \
               (r["split"] == ("train" if r["bucket"] < 80 else "test"))
    assert all(len(s) == 1 for k, s in by_id.items() if k is not None)
    again = A.split_train_test(A.build_training_table(archive.repartition(7).orderBy(F.rand(3))))
    assert sorted((r["_id"], r["split"]) for r in again.collect()) == sorted((r["_id"], r["split"]) for r in rows)


def test_labels_batch_and_online_rules(spark):
    from rsvplens.operators.messages import label_if_yes, label_unless_no
    vals = ["yes", "no", "waitlist", "YES", "No", " no", "1", None]
    df = spark.createDataFrame([(v,) for v in vals], "r string")
    got = df.select("r", label_unless_no(F.col("r")).alias("b"), label_if_yes(F.col("r")).alias("o")).collect()
    assert [(r["b"], r["o"]) for r in got] == [(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (1.0, 0.0), (1.0, 0.0),
                                              (1.0, 0.0), (1.0, 0.0), (None, 0.0)]


def test_preview_rows(spark):
    archive = spark.read.parquet(f"{data_dir('sf0.001')}/rsvp_archive.parquet")
    feats = A.build_training_table(archive)
    ids = {r["_id"] for r in feats.collect()}
    assert len(A.preview_rows(feats, 10).collect()) == min(10, len(ids))
    assert {r["_id"] for r in A.preview_rows(feats, 10).collect()} <= ids
    ordered = [r["_id"] for r in A.preview_rows(feats, 5, "_id").collect()]
    assert ordered == sorted(ids)[:5]
