"""The document archive as a source.

The archive is a table of (_id, doc) rows: a Parquet export, JSON-lines files
of whole documents, or a document-store collection read through its Spark
connector where that connector is installed. Documents are returned as text
so that every job parses exactly the fields it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RECORD


def load_archive(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """(_id, doc) rows of the archive.

    fmt 'parquet': a table with those two columns; 'json': JSON-lines files,
    one document per line, whose `_id` field (string or {"$oid": ...}) is the
    store id; 'mongodb': a collection through the connector (options carry
    the connection settings), each document re-serialised as JSON. A document whose
    only field is `doc`, as `DocumentStore` writes them, is taken from there.
    """
    opts = options or {}
    if fmt == "parquet":
        return spark.read.options(**opts).parquet(location).select("_id", "doc")
    if fmt == "json":
        lines = spark.read.options(**opts).text(location)
        oid = F.get_json_object(F.col("value"), "$._id")
        store_id = F.coalesce(F.get_json_object(oid, "$.$oid"), oid)
        return lines.select(store_id.alias("_id"), F.col("value").alias("doc"))
    if fmt == "mongodb":
        docs = spark.read.format("mongodb").options(**opts).load()
        fields = [c for c in docs.columns if c != "_id"]
        body = F.to_json("doc" if fields == ["doc"] else F.struct(*fields))
        return docs.select(F.col("_id").cast("string").alias("_id"), body.alias("doc"))
    raise ValueError(f"unknown archive format: {fmt}")


@dataclass
class DocumentStore:
    """A collection that takes archived documents through its Spark connector.

    `format` is the connector's name and `options` say where the collection is. Each
    document is stored as {_id, doc}, its JSON text turned into a nested document, and takes
    the place of one with the same _id, so that writing a batch again adds nothing.
    """

    format: str = "mongodb"
    options: dict[str, str] = field(default_factory=dict)

    def write(self, documents: DataFrame) -> None:
        replace = {"operationType": "replace", "idFieldList": "_id", "upsertDocument": "true", "convertJson": "any"}
        documents.select("_id", "doc").write.format(self.format).options(**{**replace, **self.options}).mode("append").save()


def load_archive_records(spark: SparkSession, location: str, fmt: str = "parquet",
                         schema=RECORD, options: dict | None = None) -> DataFrame:
    """The archive as typed records under `schema` (default: the declared
    record), keeping each document's store id."""
    from ..operators.archive import parse_documents
    return parse_documents(load_archive(spark, location, fmt, options), schema)
