"""Schemas of the RSVP feed: the message envelope, the record and its leaves."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic of the live feed and the label rule's two answers.
LIVE_TOPIC = "rsvp.live"

EVENT = T.StructType([
    T.StructField("eventID", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("eventURL", T.StringType()),
    T.StructField("time", T.LongType()),
])

GROUP = T.StructType([
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("group_lat", T.DoubleType()),
    T.StructField("group_lon", T.DoubleType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_state", T.StringType()),
])

MEMBER = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
])

VENUE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
])

# The nine top-level fields of an RSVP, in record order. `response` and
# `member_name` are strings: the feed sends "yes"/"no" and names.
RECORD = T.StructType([
    T.StructField("event", EVENT),
    T.StructField("group", GROUP),
    T.StructField("guests", T.LongType()),
    T.StructField("member", MEMBER),
    T.StructField("m_time", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("venue", VENUE),
    T.StructField("visibility", T.StringType()),
])

RECORD_FIELDS = [f.name for f in RECORD.fields]

# Envelope of a message as a topic source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Archive export: store id and the document text.
ARCHIVE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("doc", T.StringType()),
])


def declared_paths(schema: T.StructType = RECORD, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every declared field as (dotted path, type), parents before children, in record order."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        out.append((path, field.dataType))
        if isinstance(field.dataType, T.StructType):
            out.extend(declared_paths(field.dataType, path + "."))
    return out
