"""Payload decoding and strict JSON classification, as column expressions.

A message is usable only when its payload is exactly one JSON object (RFC 8259,
white space around it allowed). Spark's `try_parse_json` is strict about
tokens (no NaN, single quotes, leading zeros or raw control characters) but
stops after the first value and ignores whatever follows. To reject trailing
text as well, the payload is parsed inside an array followed by a sentinel
string: the text is one value exactly when the array holds two elements and the
second is the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..schema import RECORD

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# Sentinel appended after the payload; control characters keep it out of real text.
_SENTINEL = "\u0001rsvplens:end-of-payload\u0001"
_SENTINEL_JSON = '"\\u0001rsvplens:end-of-payload\\u0001"'

# Options that make `from_json` as strict as the classification above.
STRICT_JSON = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# A JSON string that holds a plain decimal number, e.g. "-6.15".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decode_payload(value: Column) -> Column:
    """Binary message value as UTF-8 text, each invalid byte sequence replaced
    by U+FFFD. Null stays null, empty stays empty; nothing else changes."""
    return F.make_valid_utf8(value.cast("string"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, as JSON does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def payload_probe(payload: Column) -> Column:
    """Variant array `[payload, sentinel]`, or null when that is not valid JSON."""
    wrapped = F.concat(F.lit("["), payload, F.lit("," + _SENTINEL_JSON + "]"))
    return F.try_parse_json(wrapped)


def _third_element_absent(probe: Column) -> Column:
    # A JSON null element is a variant null, not SQL NULL, so only a missing
    # third element gives NULL here.
    return F.try_variant_get(probe, "$[2]", "variant").isNull()


def payload_reason(value: Column, payload: Column, probe: Column) -> Column:
    """Why a payload is not one JSON object, or null when it is one.

    'null_value': the message has no value; 'empty': nothing but white space;
    'malformed': not a single well-formed JSON value (truncated, NaN tokens,
    trailing text); 'not_an_object': one JSON value that is not an object.
    """
    stripped = F.ltrim(payload, F.lit(JSON_SPACE))
    single = (probe.isNotNull()
              & (F.try_variant_get(probe, "$[1]", "string") == F.lit(_SENTINEL))
              & _third_element_absent(probe))
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(stripped == "", F.lit("empty"))
            .when(~F.coalesce(single, F.lit(False)), F.lit("malformed"))
            .when(F.substring(stripped, 1, 1) != "{", F.lit("not_an_object")))


def object_path(probe: Column, path: str) -> Column:
    """Variant at `path` ('$.group.group_lat') inside the payload object."""
    return F.try_variant_get(probe, "$[0]" + path[1:], "variant")


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean,
    null; 'absent' when the value itself is missing (SQL NULL)."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit("absent"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def kind_from_schema(v: Column, schema: Column) -> Column:
    """`json_kind` of a variant whose `schema_of_variant` is already known."""
    return (F.when(v.isNull(), F.lit("absent"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def parse_record(payload: Column, is_object: Column) -> Column:
    """The typed nine-field record of an object payload, null otherwise.

    Keys match exactly; unknown keys are ignored and absent ones are null. A
    leaf of the wrong JSON type is null without touching its siblings; string
    leaves take non-string values as their compact JSON text.
    """
    return F.when(is_object, F.from_json(payload, RECORD, STRICT_JSON))
