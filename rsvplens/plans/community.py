"""Jobs for members and organisers, and the upkeep of the archive they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.field_names import renamed_document
from ..operators import archive as A
from ..operators import clashes, latest, recommend
from ..operators import messages as M
from ..session import scratch_path
from . import common


def migrate_archive_fields(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The archive with all values under the declared field names, so that answers sent under
    other names (mtime, Response, event_id, event_name, event_url) reach training and counts.

    It is written to `out_dir` (a new folder by default) as the table rsvp_archive that every
    other job can read from there, with a column `changed` for documents that had such names.
    """
    renamed = common.archive(spark, folder).withColumn("renamed", renamed_document(F.col("doc")))
    migrated = renamed.select("_id", F.coalesce("renamed", "doc").alias("doc"), F.col("renamed").isNotNull().alias("changed"))
    return common.materialize(migrated, f"{out_dir or scratch_path(spark, 'migrated')}/rsvp_archive.parquet")


def _latest_answers(spark: SparkSession, folder: str) -> DataFrame:
    documents = A.parse_documents(common.archive(spark, folder), A.record_subset(latest.FIELDS))
    answers = latest.latest_answers(documents, M.parse_rsvp_records(common.messages(spark, folder)))
    return common.materialize(answers, name="latest-answers")


def recommend_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five groups for each member that they have not answered yet, by how many members
    these share with the groups that the member attends."""
    known = _latest_answers(spark, folder).where("member_id is not null and group_id is not null")
    answered = common.materialize(known.groupBy("member_id", "group_id").agg(F.max("coming").alias("attends")), name="answered-groups")
    alike = recommend.group_likeness(answered.where("attends").select("member_id", "group_id"))
    return recommend.recommend_groups(answered, alike)


def clashing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events within 10 km and two hours of each other, the people that each expects, and how
    many members have promised to come to both."""
    answers = _latest_answers(spark, folder)
    events = common.materialize(clashes.events_with_place(answers), name="placed-events")
    coming = answers.where("coming and event_id is not null and member_id is not null").select("event_id", "member_id").distinct()
    return clashes.clashing_events(events, coming)
