"""Operators on the document archive: typed load, feature table, split,
response profile, schema inference and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ..functions import payload as P
from ..functions.json_numbers import with_plain_numbers
from ..functions.payload import allow_repeated_keys
from ..schema import RECORD, RECORD_FIELDS
from .messages import emit_where, label_if_yes, label_unless_no

FEATURES = ["group_lat", "group_lon"]


def load_archive_typed(archive: DataFrame) -> DataFrame:
    """Every archive row as `_id` plus the nine typed record fields.

    Keys match exactly, mistyped leaves are null, non-string values of string
    fields become their compact JSON text and unknown keys are ignored.
    """
    rec = F.from_json(F.col("doc"), RECORD, P.STRICT_JSON)
    return archive.select("_id", rec.alias("_rec")).select(
        "_id", *[F.col("_rec").getField(n).alias(n) for n in RECORD_FIELDS])


def record_subset(fields: dict[str, list[str] | None]) -> T.StructType:
    """The record schema narrowed to some top-level fields (and, for structs,
    some of their leaves), in record order. Reading fewer fields gives the
    same values for them: each leaf is typed on its own."""
    out = []
    for f in RECORD.fields:
        if f.name not in fields:
            continue
        leaves = fields[f.name]
        if leaves is None or not isinstance(f.dataType, T.StructType):
            out.append(f)
        else:
            out.append(T.StructField(f.name, T.StructType([x for x in f.dataType.fields if x.name in leaves])))
    return T.StructType(out)


def parse_documents(archive: DataFrame, schema: T.StructType) -> DataFrame:
    """`_id` and the fields of `schema` read from each document, parsed once."""
    rec = F.from_json(F.col("doc"), schema, P.STRICT_JSON)
    return archive.select("_id", rec.alias("_rec")).select(
        "_id", *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields])


def build_training_table(archive: DataFrame, extra: dict[str, tuple[str, str | None]] | None = None) -> DataFrame:
    """Labelled feature rows: one per archive row with city, both coordinates
    and a response; label 0.0 only for exactly 'no'. `extra` adds columns, each a
    top-level field or a leaf in one ({'group_id': ('group', 'group_id')}), and keeps only
    the rows that have them all.

    Only the three group leaves, the response and the id are parsed, and rows
    are kept through `emit_where`, so each document is parsed once.
    """
    fields = {"group": ["group_city", "group_lat", "group_lon"], "response": None, "rsvp_id": None}
    added = {}
    for name, (top, leaf) in (extra or {}).items():
        fields[top] = None if leaf is None else [*(fields.get(top) or []), leaf]
        added[name] = F.col(top) if leaf is None else F.col(top).getField(leaf)
    rows = parse_documents(archive, record_subset(fields))
    g = F.col("group")
    complete = (g.getField("group_city").isNotNull() & g.getField("group_lat").isNotNull()
                & g.getField("group_lon").isNotNull() & F.col("response").isNotNull())
    for value in added.values():
        complete = complete & value.isNotNull()
    return emit_where(rows, complete, [
        "_id", "rsvp_id", g.getField("group_city").alias("group_city"),
        g.getField("group_lat").alias("group_lat"), g.getField("group_lon").alias("group_lon"),
        label_unless_no(F.col("response")).alias("label"), *(v.alias(n) for n, v in added.items())])


def split_bucket(rsvp_id, seed: int = 42):
    """Bucket 0-99 of an id: the first 8 hex digits of MD5('<seed>:<id>'),
    read as an unsigned integer, modulo 100. Null for a null id. The same id
    always lands in the same bucket, whatever the partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rsvp_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_train_test(features: DataFrame, fraction: float = 0.8, seed: int = 42,
                     key: str | None = "rsvp_id") -> DataFrame:
    """Adds `bucket` and `split` ('train' when bucket < 100 * fraction, else
    'test'; a null bucket is 'test').

    With a `key` the split is a hash of it, so it is repeatable, keeps all rows
    of one key together and does not depend on partitioning. Without one,
    rows are split at random with a seeded `rand` (repeatable only for the same
    partitioning) and `bucket` is null.
    """
    cut = int(round(fraction * 100))
    if key is None:
        draw = F.rand(seed)
        return (features.withColumn("bucket", F.lit(None).cast("int"))
                .withColumn("split", F.when(draw < fraction, F.lit("train")).otherwise(F.lit("test"))))
    bucket = split_bucket(F.col(key), seed)
    return (features.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test"))))


def assemble_features(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """`features` as the array of the coordinates, latitude first, unscaled."""
    return features.select("_id", "label", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def label_rule_disagreements(archive: DataFrame) -> DataFrame:
    """Rows whose response is neither exactly 'yes' nor exactly 'no': the batch
    rule calls them 1.0 and the online rule 0.0."""
    typed = parse_documents(archive, record_subset({"response": None, "rsvp_id": None}))
    third = F.col("response").isNotNull() & ~F.col("response").isin("yes", "no")
    return emit_where(typed, third, [
        "_id", "rsvp_id", "response",
        label_unless_no(F.col("response")).alias("batch_label"),
        label_if_yes(F.col("response")).alias("online_label")])


def profile_response_values(archive: DataFrame) -> DataFrame:
    """Count of documents per raw response value and its JSON type.

    The grouping has a handful of keys, so the partial aggregate on each
    partition leaves almost nothing to shuffle, however skewed the answers.
    """
    allow_repeated_keys(archive.sparkSession)
    v = F.try_variant_get(F.try_parse_json(F.col("doc")), "$.response", "variant")
    text = F.from_json(F.col("doc"), "response string", P.STRICT_JSON).getField("response")
    rows = archive.select(P.json_kind(v).alias("kind"), text.alias("response"))
    rows = rows.withColumn("response", F.when(F.col("kind").isin("null", "absent"),
                                              F.lit(None).cast("string")).otherwise(F.col("response")))
    return (rows.groupBy("response", "kind").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("batch_label", label_unless_no(F.col("response"))))


def preview_rows(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """The first `n` rows; unordered unless `order_by` names a column, in which
    case Spark keeps a top-n per partition and merges them (no full sort)."""
    return df.orderBy(order_by).limit(n) if order_by else df.limit(n)


def infer_archive_schema(archive: DataFrame) -> DataFrame:
    """Every leaf path of the documents, the type covering its values and the
    number of documents holding a non-null scalar there.

    Types: all integral numbers give bigint, numbers with a fraction or
    exponent double, all strings string, all booleans boolean, any other mix
    string, only nulls null. Arrays add '[]' to the path.

    Each document yields its distinct leaf paths with a bit mask of kinds (see
    `json_paths`); the masks are OR-ed and the documents counted per path, both
    combined map-side, so the shuffle carries one row per path and partition.
    """
    from ..functions import json_paths as J
    leaves = archive.select(F.explode(J.leaf_paths(F.col("doc"))).alias("e")).select("e.path", "e.mask")
    non_null = F.col("mask").bitwiseAND(F.lit(~J.NULL & 0xFF)) != 0
    agg = leaves.groupBy("path").agg(F.bit_or("mask").alias("kinds"),
                                     F.count(F.when(non_null, 1)).alias("docs"))
    k = F.col("kinds")

    def has(bit):
        return k.bitwiseAND(F.lit(bit)) != 0

    numbers = has(J.INTEGRAL) | has(J.FRACTION)
    n_kinds = (numbers.cast("int") + has(J.STRING).cast("int") + has(J.BOOLEAN).cast("int"))
    dtype = (F.when(n_kinds == 0, F.lit("null"))
             .when(n_kinds > 1, F.lit("string"))
             .when(has(J.FRACTION), F.lit("double"))
             .when(has(J.INTEGRAL), F.lit("bigint"))
             .when(has(J.BOOLEAN), F.lit("boolean"))
             .otherwise(F.lit("string")))
    return agg.select("path", dtype.alias("type"), F.col("docs").cast("bigint").alias("docs"))


def sampled_schema_inference(archive: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The schema of a random sample of documents, as a document store's
    connector infers it by default to load faster. Rows are chosen by a hash
    of the store id, so the sample does not depend on partitioning; `docs`
    counts documents of the sample."""
    cut = int(fraction * 1_000_000)
    sample = archive.filter(
        (F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("_id"))), 1, 8), 16, 10)
         .cast("bigint") % 1_000_000) < cut)
    return infer_archive_schema(sample)


# A JSON string (kept whole), or a number with a decimal part of zeros.
NUMBER_TAIL = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9]+)\.0+(?![0-9eE])'


def canonical_json(doc):
    """A text equal for documents that hold equal JSON values: object keys are
    sorted, layout and escapes are normalised, numbers keep their value. A
    document that does not parse is compared by its exact text."""
    text = F.to_json(F.try_parse_json(with_plain_numbers(doc)))
    # 100 and 1e2 are one number: drop empty decimals, passing over strings.
    return F.coalesce(F.regexp_replace(text, NUMBER_TAIL, "$1$2"), F.concat(F.lit("\u0000raw:"), doc))


def dedupe_archive_documents(archive: DataFrame) -> DataFrame:
    """One row per class of equal documents: the smallest `_id`, its text and
    the number of copies.

    Documents are grouped by a SHA-256 of their canonical JSON, so the shuffle
    carries 32 bytes of key per row; min/count combine map-side, so a document
    stored many times costs no more than one.
    """
    allow_repeated_keys(archive.sparkSession)
    keyed = archive.select(F.sha2(canonical_json(F.col("doc")), 256).alias("_key"),
                           F.struct("_id", "doc").alias("_first"))
    out = keyed.groupBy("_key").agg(F.min("_first").alias("_first"),
                                    F.count(F.lit(1)).alias("copies"))
    return out.select("_first._id", "_first.doc", "copies")
