"""Everyone's latest answer to each RSVP, with what it says about the event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .messages import emit_where

# Record fields that are needed; documents are parsed for these only.
FIELDS = {"event": ["eventID", "time"], "group": ["group_id"], "guests": None, "member": ["member_id"], "m_time": None,
          "response": None, "rsvp_id": None, "venue": ["lat", "lon"]}


def latest_answers(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per rsvp_id: rsvp_id, m_time, coming (the response is exactly 'yes'), guests,
    event_id, event_time, group_id, member_id, lat and lon of the venue.

    `documents` are archived records (with _id), `messages` live ones (with partition, offset
    and corrupt). The largest m_time wins, then a live record over an archived one, then the
    larger (partition, offset) or _id. Records without rsvp_id or m_time take no part. The
    winner is a maximum, so a record that was sent many times costs one row per task.
    """
    said = F.struct(F.coalesce(F.col("response") == "yes", F.lit(False)).alias("coming"), F.coalesce("guests", F.lit(0)).alias("guests"),
                    F.col("event.eventID").alias("event_id"), F.col("event.time").alias("event_time"),
                    F.col("group.group_id").alias("group_id"), F.col("member.member_id").alias("member_id"),
                    F.col("venue.lat").alias("lat"), F.col("venue.lon").alias("lon"))

    def ranked(records: DataFrame, live: bool) -> DataFrame:
        place = [F.col("partition"), F.col("offset"), F.lit("")] if live else [F.lit(0), F.lit(0).cast("long"), F.col("_id")]
        rank = F.struct("m_time", F.lit(live).alias("live"), *(c.alias(n) for c, n in zip(place, ("partition", "offset", "_id"))))
        known = F.col("rsvp_id").isNotNull() & F.col("m_time").isNotNull()
        return emit_where(records, known & ~F.col("corrupt") if live else known, ["rsvp_id", rank.alias("rank"), said.alias("said")])

    best = ranked(documents, False).union(ranked(messages, True)).groupBy("rsvp_id").agg(F.max(F.struct("rank", "said")).alias("best"))
    return best.select("rsvp_id", F.col("best.rank.m_time").alias("m_time"), "best.said.*")
