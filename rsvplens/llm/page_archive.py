"""Content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. The exact header of every
record is kept in a table of its own with the digest of its payload, and joining the
two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_FROM_BYTES = 1000


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """page_id, header and payload of a WARC record for each row of `pages` (page_id,
    url, html).

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads
    of at least 1000 bytes, the one with the largest page_id is a response and the others
    are revisits that refer to it; smaller payloads are all responses. Rows that repeat a
    page_id and payload are alike. `date` goes into every header.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    large = rows.where(F.length("payload") >= REVISIT_FROM_BYTES)
    # Only payloads that several pages have: a table of digests, without the bytes.
    again = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(again, "digest", "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.sha1("payload"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), urn("response"))).otherwise(F.lit("\r\n")),
        F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.length("payload")).cast("string"), F.lit("\r\n\r\n"))
    return rows.select("page_id", header.alias("header"), "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Write `records` (an id column, header, payload) to `folder`/headers and
    `folder`/payloads, which must not exist yet."""
    rows = records.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    rows.drop("payload").write.parquet(f"{folder}/headers")
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records: id column, header and payload. Stored bytes that no longer
    match their digest raise an error."""
    stored = spark.read.parquet(f"{folder}/payloads")
    whole = F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary"))
    return spark.read.parquet(f"{folder}/headers").join(stored.select("digest", whole.alias("payload")), "digest").drop("digest")


def record_bytes(records: DataFrame) -> DataFrame:
    """`records` with a column record: the bytes of the WARC record as they stand in a
    file. A revisit has no block."""
    block = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")))
