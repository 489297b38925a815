"""Operators on message envelopes: decode, classify, parse, validate, extract.

All of them are projections over built-in expressions, so they run inside
whole-stage code generation, work unchanged on streaming input and need no
shuffle. Each keeps the envelope's `partition` and `offset` as the key.

Rows are selected with `emit_where` rather than `filter`: the optimizer would
otherwise copy the JSON parse behind a derived column into the pushed-down
filter and evaluate it twice per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import payload as P
from ..schema import LIVE_TOPIC, RECORD, RECORD_FIELDS, declared_paths

KEY = ["partition", "offset"]


def emit_where(df: DataFrame, keep: Column, columns: list) -> DataFrame:
    """Rows of `df` where `keep` holds, projected to `columns`, with every
    expression evaluated once per input row (the rows leave through a
    generator, which the optimizer does not push filters through)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(keep, F.array(F.struct(*cols)))))


def topic_messages(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Messages of one topic; the predicate reaches the Parquet scan."""
    return messages.filter(F.col("topic") == F.lit(topic))


def classify_messages(messages: DataFrame, topic: str | None = LIVE_TOPIC) -> DataFrame:
    """Adds `payload` (UTF-8 text), `_probe` (strict parse) and `reason`
    (null for a payload that is exactly one JSON object)."""
    P.allow_repeated_keys(messages.sparkSession)
    df = topic_messages(messages, topic) if topic else messages
    df = df.withColumn("payload", P.decode_payload(F.col("value")))
    df = df.withColumn("_probe", P.payload_probe(F.col("payload")))
    return df.withColumn("reason", P.payload_reason(F.col("value"), F.col("payload"), F.col("_probe")))


def decode_payloads(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """partition, offset and the value decoded as text; the key is ignored."""
    return (topic_messages(messages, topic)
            .select(*KEY, P.decode_payload(F.col("value")).alias("payload")))


def quarantine_bad_messages(messages: DataFrame, topic: str = LIVE_TOPIC,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose payload is not exactly one JSON object, with the reason."""
    df = classify_messages(messages, topic)
    return emit_where(df, F.col("reason").isNotNull(), [*KEY, *keep, "payload", "reason"])


def live_documents(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """The JSON object of each message that holds exactly one, as text in the column doc."""
    df = classify_messages(messages, topic)
    return emit_where(df, F.col("reason").isNull(), [F.col("payload").alias("doc")])


def parse_rsvp_records(messages: DataFrame, topic: str = LIVE_TOPIC,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine typed record fields of each message, flattened one level, and
    `corrupt` (true, with all fields null, when the payload is not one object)."""
    df = classify_messages(messages, topic)
    is_object = F.col("reason").isNull()
    df = df.withColumn("_rec", P.parse_record(F.col("payload"), is_object))
    return df.select(*KEY, *keep, *[F.col("_rec").getField(n).alias(n) for n in RECORD_FIELDS],
                     (~is_object).alias("corrupt"))


def complete_record(df: DataFrame) -> Column:
    """Non-corrupt with all nine top-level fields non-null (ANDed null tests,
    not `na.drop`, which would also drop NaN values)."""
    complete = ~F.col("corrupt")
    for name in RECORD_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return complete


def drop_incomplete_records(records: DataFrame) -> DataFrame:
    """Keeps records whose nine top-level fields are all non-null; nulls inside
    the structs do not drop a row."""
    return emit_where(records, complete_record(records), records.columns)


def _as_text(schema: T.StructType) -> T.StructType:
    """The same fields with every leaf read as text (any non-null JSON value)."""
    return T.StructType([
        T.StructField(f.name, _as_text(f.dataType) if isinstance(f.dataType, T.StructType)
                      else T.StringType())
        for f in schema.fields])


def validate_record_fields(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """For each JSON-object message: the declared top-level fields that are
    absent or null (`missing`), and the declared fields, as dotted paths, whose
    non-null value has the wrong JSON type (`mistyped`).

    Three parses of the same text tell the cases apart without building a
    document tree: the typed record (null where the type is wrong), every
    top-level value as text (non-null whenever the JSON value is), and the
    leaves of each struct as text (non-null whenever the leaf is present in an
    object).
    """
    df = classify_messages(messages, topic)
    df = emit_where(df, F.col("reason").isNull(), [*KEY, "payload"])
    top_text = T.StructType([T.StructField(f.name, T.StringType()) for f in RECORD.fields])
    df = df.select(*KEY,
                   F.from_json("payload", RECORD, P.STRICT_JSON).alias("_typed"),
                   F.from_json("payload", top_text, P.STRICT_JSON).alias("_top"),
                   F.from_json("payload", _as_text(RECORD), P.STRICT_JSON).alias("_text"))
    typed, top, text = F.col("_typed"), F.col("_top"), F.col("_text")
    missing, mistyped = [], []
    for path, dtype in declared_paths(RECORD):
        parts = path.split(".")
        if len(parts) == 1:
            present = top.getField(path).isNotNull()
            missing.append(F.when(~present, F.lit(path)))
            typed_value = typed.getField(path)
        else:
            present = text.getField(parts[0]).getField(parts[1]).isNotNull()
            typed_value = typed.getField(parts[0]).getField(parts[1])
        if isinstance(dtype, (T.StructType, T.DoubleType, T.LongType)):
            mistyped.append(F.when(present & typed_value.isNull(), F.lit(path)))
    return df.select(*KEY,
                     F.array_compact(F.array(*missing)).alias("missing"),
                     F.array_compact(F.array(*mistyped)).alias("mistyped"))


def with_feature_paths(df: DataFrame, probe: str = "_probe") -> DataFrame:
    """Adds `response` (text), `group_lat`, `group_lon` (doubles) and
    `_group_kind`, read by path from the probed payload object.

    Each variant value is extracted once in its own projection and then
    inspected, so no extraction is repeated per row.
    """
    p = F.col(probe)
    df = df.select("*",
                   P.object_path(p, "$.response").alias("_resp_v"),
                   P.object_path(p, "$.group").alias("_group_v"),
                   P.object_path(p, "$.group.group_lat").alias("_lat_v"),
                   P.object_path(p, "$.group.group_lon").alias("_lon_v"))
    df = df.select("*", *[F.schema_of_variant(F.col(c)).alias(c + "t")
                          for c in ("_resp_v", "_group_v", "_lat_v", "_lon_v")])

    def kind(c: str) -> Column:
        return P.kind_from_schema(F.col(c), F.col(c + "t"))

    def coord(c: str) -> Column:
        text = F.try_variant_get(F.col(c), "$", "string")
        value = (F.when(kind(c) == "number", F.try_variant_get(F.col(c), "$", "double"))
                 .when((kind(c) == "string") & text.rlike(P.DECIMAL_TEXT), text.cast("double")))
        return F.when(F.abs(value) < float("inf"), value)  # 1e400 is no coordinate

    resp = (F.when(kind("_resp_v").isin("absent", "null"), F.lit(None).cast("string"))
            .when(kind("_resp_v") == "string", F.try_variant_get(F.col("_resp_v"), "$", "string"))
            .otherwise(F.to_json(F.col("_resp_v"))))
    out = df.select("*", resp.alias("response"), coord("_lat_v").alias("group_lat"),
                    coord("_lon_v").alias("group_lon"), kind("_group_v").alias("_group_kind"))
    return out.drop("_resp_v", "_group_v", "_lat_v", "_lon_v", "_resp_vt", "_group_vt", "_lat_vt", "_lon_vt")


def extract_feature_paths(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Response (as text) and the two group coordinates read by path from each
    JSON-object message, whatever its other fields hold."""
    df = classify_messages(messages, topic)
    df = emit_where(df, F.col("reason").isNull(), [*KEY, "payload", "_probe"])
    # The record reader keeps the order of keys and the digits of numbers in its text.
    response = F.from_json("payload", "response string", P.STRICT_JSON)["response"]
    return with_feature_paths(df).select(*KEY, response.alias("response"), "group_lat", "group_lon")


def label_if_yes(response: Column) -> Column:
    """Online label: 1.0 only for the exact answer 'yes'; anything else,
    null included, is 0.0."""
    return F.when(response == F.lit("yes"), F.lit(1.0)).otherwise(F.lit(0.0))


def label_unless_no(response: Column) -> Column:
    """Batch label: 0.0 only for the exact answer 'no'; any other non-null
    answer is 1.0. Null stays null."""
    return (F.when(response.isNull(), F.lit(None).cast("double"))
            .when(response == F.lit("no"), F.lit(0.0)).otherwise(F.lit(1.0)))


def online_view(messages: DataFrame, topic: str = LIVE_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every live message with its features and `_why`, the reason the online
    learner cannot use it (null when it can)."""
    df = with_feature_paths(classify_messages(messages, topic))
    why = (F.when(F.col("reason").isNotNull(), F.col("reason"))
           .when(F.col("_group_kind") != "object", F.lit("missing_group"))
           .when(F.col("group_lat").isNull() | F.col("group_lon").isNull(), F.lit("bad_coordinate")))
    return df.select(*KEY, "timestamp", *keep, "payload", "response", "group_lat", "group_lon",
                     why.alias("_why"))


def points_of(view: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return emit_where(view, F.col("_why").isNull(),
                      [*KEY, "timestamp", *keep, label_if_yes(F.col("response")).alias("label"),
                       "group_lat", "group_lon"])


def rejects_of(view: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return emit_where(view, F.col("_why").isNotNull(), [*KEY, *keep, "payload", F.col("_why").alias("reason")])


def online_labeled_points(messages: DataFrame, topic: str = LIVE_TOPIC,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled points for the online learner: label 1.0 only for the exact
    JSON string 'yes', features group latitude and longitude. Columns named in
    `keep` are passed through."""
    return points_of(online_view(messages, topic, keep), keep)


def online_rejects(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Messages the online learner cannot use, with the reason: the
    quarantine reason, 'missing_group' or 'bad_coordinate'."""
    return rejects_of(online_view(messages, topic))
