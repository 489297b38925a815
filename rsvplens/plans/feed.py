"""Jobs over the message log and the document archive that need no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as A
from ..operators import inferred as I
from ..operators import messages as M
from ..operators import positions as Pos
from ..session import path_exists, scratch_path
from . import common


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Live message values as text."""
    return M.decode_payloads(common.messages(spark, folder))


def parse_rsvp_records(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages as typed, flattened RSVP records with a corrupt flag."""
    return M.parse_rsvp_records(common.messages(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Live messages that are not one JSON object, with the reason, appended
    to the quarantine table (default: a new one in the checkpoint root)."""
    bad = M.quarantine_bad_messages(common.messages(spark, folder))
    return common.append_batch(bad, table or scratch_path(spark, "quarantine"))


def validate_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and mistyped declared fields of each live JSON object."""
    return M.validate_record_fields(common.messages(spark, folder))


def extract_feature_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Response and coordinates read by path from each live JSON object."""
    return M.extract_feature_paths(common.messages(spark, folder))


def drop_incomplete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Live records with all nine top-level fields present."""
    records = M.parse_rsvp_records(common.messages(spark, folder))
    return M.drop_incomplete_records(records).select("partition", "offset", "rsvp_id", "response")


def online_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled points of the online learner."""
    return M.online_labeled_points(common.messages(spark, folder))


def online_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Live messages the online learner cannot use, with the reason, appended
    to the rejects table (default: a new one in the checkpoint root)."""
    rejects = M.online_rejects(common.messages(spark, folder))
    return common.append_batch(rejects, table or scratch_path(spark, "rejects"))


def load_archive_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as typed RSVP rows with their store id."""
    return A.load_archive_typed(common.archive(spark, folder))


def load_archive_inferred(spark: SparkSession, folder: str, schema_path: str | None = None) -> DataFrame:
    """Every document as a typed record under the schema that the documents imply, as JSON text.

    The schema is kept at `schema_path` (default: a new folder in the checkpoint root)
    and read from there if it exists already."""
    archive, path = common.archive(spark, folder), schema_path or scratch_path(spark, "record-schema")
    if not path_exists(spark, path):
        I.save_schema(spark, I.infer_record_schema(archive), path)
    return I.read_documents(archive, I.load_schema(spark, path)).select("_id", F.to_json("record").alias("record"))


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled feature table, written once for reuse and read back."""
    return common.materialize(A.build_training_table(common.archive(spark, folder)), name="features")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with their MD5 bucket and split."""
    feats = A.split_train_test(A.build_training_table(common.archive(spark, folder)))
    return feats.select("_id", "rsvp_id", "bucket", "split")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the coordinate vector, latitude first."""
    return A.assemble_features(A.build_training_table(common.archive(spark, folder)))


def label_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Archived answers the batch and online label rules treat differently."""
    return A.label_rule_disagreements(common.archive(spark, folder))


def profile_response_values(spark: SparkSession, folder: str) -> DataFrame:
    """Document count per raw response value and JSON type."""
    return A.profile_response_values(common.archive(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 10, order_by: str | None = None) -> DataFrame:
    """The first rows of the feature table."""
    return A.preview_rows(A.build_training_table(common.archive(spark, folder)), n, order_by)


def infer_archive_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf path of the archive with its type and document count."""
    return A.infer_archive_schema(common.archive(spark, folder))


def sampled_schema_inference(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """The archive's schema inferred from a hashed sample of documents."""
    return A.sampled_schema_inference(common.archive(spark, folder), fraction)


def dedupe_archive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct document, written as a new table and read back."""
    return common.materialize(A.dedupe_archive_documents(common.archive(spark, folder)), name="deduped")


def consumer_lag_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Committed position, end offset and lag per consumer group and partition."""
    return Pos.consumer_lag(common.commits(spark, folder), common.messages(spark, folder))


def upsert_rsvp_state(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Current state per RSVP id: the archive is merged into the state table,
    then the live messages; each merge rewrites only the key buckets it
    touches, and merging the same records again changes nothing."""
    from ..operators import state as St
    target = state_dir or scratch_path(spark, "state")
    archived = A.parse_documents(common.archive(spark, folder), A.record_subset(St.STATE_FIELDS))
    St.upsert_state(spark, target, St.state_records(archive_typed=archived))
    live = M.parse_rsvp_records(common.messages(spark, folder))
    return St.upsert_state(spark, target, St.state_records(live_records=live))


def publish_archive_to_topic(spark: SparkSession, folder: str, topic: str = "rsvp.replay") -> DataFrame:
    """Archived documents published to a folder as unkeyed messages of `topic`,
    and read back from there."""
    from ..sources.messages import publish_messages
    target = scratch_path(spark, "published")
    publish_messages(common.archive(spark, folder), "doc", topic, "files", target)
    return spark.read.parquet(target).select("key", "value", "topic")


# Result SQL (DuckDB, tables as views under their names) stating what some
# of the jobs above return; the tests compare the jobs with it.

# A typed leaf as JSON-aware SQL: strings as text, other non-null values as
# their compact JSON text, mistyped numbers as null.
ARCHIVE_FIELDS_SQL = """
  SELECT _id, doc,
    CASE WHEN json_type(doc, '$.rsvp_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.rsvp_id') AS BIGINT) END AS rsvp_id,
    CASE json_type(doc, '$.group.group_city') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.group.group_city')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$.group.group_city') AS VARCHAR) END AS group_city,
    CASE WHEN json_type(doc, '$.group.group_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(doc, '$.group.group_lat') AS DOUBLE) END AS group_lat,
    CASE WHEN json_type(doc, '$.group.group_lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(doc, '$.group.group_lon') AS DOUBLE) END AS group_lon,
    json_type(doc, '$.response') AS response_type,
    CASE json_type(doc, '$.response') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.response')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$.response') AS VARCHAR) END AS response
  FROM rsvp_archive
"""

TRAINING_TABLE_SQL = f"""
WITH a AS ({ARCHIVE_FIELDS_SQL})
SELECT _id, rsvp_id, group_city, group_lat, group_lon,
       CASE WHEN response = 'no' THEN 0.0 ELSE 1.0 END AS label
FROM a
WHERE group_city IS NOT NULL AND group_lat IS NOT NULL AND group_lon IS NOT NULL AND response IS NOT NULL
"""

SPLIT_SQL = f"""
WITH f AS ({TRAINING_TABLE_SQL}),
b AS (SELECT _id, rsvp_id,
             CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(rsvp_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100
                  AS INTEGER) AS bucket
      FROM f)
SELECT _id, rsvp_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM b
"""

ASSEMBLED_FEATURES_SQL = f"""
WITH f AS ({TRAINING_TABLE_SQL})
SELECT _id, label, [group_lat, group_lon] AS features FROM f
"""

LABEL_DISAGREEMENTS_SQL = f"""
WITH a AS ({ARCHIVE_FIELDS_SQL})
SELECT _id, rsvp_id, response, 1.0 AS batch_label, 0.0 AS online_label
FROM a WHERE response IS NOT NULL AND response NOT IN ('yes', 'no')
"""

RESPONSE_PROFILE_SQL = f"""
WITH a AS ({ARCHIVE_FIELDS_SQL}),
k AS (SELECT response,
             CASE response_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
                  WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                  ELSE 'absent' END AS kind
      FROM a)
SELECT response, kind, count(*) AS n,
       CASE WHEN response IS NULL THEN NULL WHEN response = 'no' THEN 0.0 ELSE 1.0 END AS batch_label
FROM k GROUP BY response, kind
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY consumer_group, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits WHERE topic = 'rsvp.live'),
p AS (SELECT consumer_group, "partition", committed_offset AS position, committed_at AS last_commit_at
      FROM c WHERE rn = 1),
m AS (SELECT "partition", "offset" FROM rsvp_messages WHERE topic = 'rsvp.live')
SELECT p.consumer_group, p."partition", p.position, p.last_commit_at,
       (SELECT max(m."offset") + 1 FROM m WHERE m."partition" = p."partition") AS end_offset,
       (SELECT count(*) FROM m WHERE m."partition" = p."partition" AND m."offset" >= p.position) AS lag
FROM p
"""

PUBLISHED_MESSAGES_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(doc) AS value, 'rsvp.replay' AS topic FROM rsvp_archive
"""
