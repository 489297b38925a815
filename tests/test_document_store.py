"""Archived documents in a document store. The store is a stand-in that keeps one file per _id."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from rsvplens.schema import ENVELOPE
from rsvplens.sources.archive import DocumentStore, load_archive
from rsvplens.sources.messages import TopicSource, read_messages
from rsvplens.streaming import archiver
from rsvplens.streaming.runner import run_to_end


class FolderStore(DataSource):
    """Keeps {_id, doc} documents, as the store's connector does with its replace operation."""

    @classmethod
    def name(cls):
        return "folder_store"

    def schema(self):
        return "_id string, doc struct<response:string>"

    def writer(self, schema, overwrite):
        return FolderWriter(dict(self.options))

    def reader(self, schema):
        raise NotImplementedError


class FolderWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = {k.lower(): v for k, v in options.items()}

    def write(self, rows):
        assert self.options["operationtype"] == "replace" and self.options["idfieldlist"] == "_id" and self.options["convertjson"] == "any"
        for row in rows:
            with open(os.path.join(self.options["collection"], row["_id"]), "w") as file:
                json.dump(json.loads(row["doc"]), file)
        return WriterCommitMessage()


def test_a_batch_written_again_adds_nothing(spark, workdir):
    spark.dataSource.register(FolderStore)
    os.mkdir(f"{workdir}/collection")
    payloads = [b'{"response": "yes", "tags": [1, "a"]}', b"not json", b' {"response": "no"} ']
    rows = [(None, p, "rsvp.live", 0, i, None, 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE).selectExpr("* except (timestamp, timestampType)", "timestamp_seconds(1700000000) as timestamp",
                                                     "timestampType").write.parquet(f"{workdir}/inbox")
    store = DocumentStore("folder_store", {"collection": f"{workdir}/collection"})
    for run in range(2):  # the second run has a new checkpoint and reads everything again
        stream = read_messages(spark, TopicSource("files", f"{workdir}/inbox"))
        run_to_end(archiver.start_archiver(stream, f"{workdir}/out", f"{workdir}/checkpoint{run}", None, store=store))
        stored = {name: json.load(open(f"{workdir}/collection/{name}")) for name in os.listdir(f"{workdir}/collection")}
        archive = load_archive(spark, f"{workdir}/out/archive").distinct().collect()
        assert stored == {r["_id"]: json.loads(r["doc"]) for r in archive} and len(stored) == 2


def test_start_at_the_end_of_a_folder(spark, workdir):
    rows = lambda partition, offsets: spark.createDataFrame([(None, b"{}", "rsvp.live", partition, o, None, 0) for o in offsets], ENVELOPE)
    inbox, source = f"{workdir}/inbox", TopicSource("files", f"{workdir}/inbox", starting="latest", positions=f"{workdir}/ends")
    rows(0, [3, 4, 5]).write.parquet(inbox)
    assert read_messages(spark, source, streaming=False).count() == 0
    rows(0, [6, 7]).union(rows(1, [0, 1])).write.mode("append").parquet(inbox)
    found = read_messages(spark, source, streaming=False).select("partition", "offset").collect()
    assert sorted(map(tuple, found)) == [(0, 6), (0, 7), (1, 0), (1, 1)]
    with pytest.raises(ValueError):
        read_messages(spark, TopicSource("files", inbox, starting="latest"))
