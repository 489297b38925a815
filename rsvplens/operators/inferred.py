"""Documents read under the schema that they imply themselves.

The declared record names the fields that every job needs; documents hold more (topics,
photos, tags). Here the types at every path are merged over all documents into one nested
schema, which is kept as a file, so that later loads read the same columns without
another pass over the archive.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import STRICT_JSON, allow_repeated_keys


def _column_type(found: T.DataType) -> T.DataType:
    """The column type for a type found in documents: numbers with a fraction or an exponent
    are doubles, and a path that mixes types, or holds only nulls, is text."""
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, _column_type(f.dataType)) for f in found.fields])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_column_type(found.elementType))
    if isinstance(found, (T.DecimalType, T.DoubleType)):
        return T.DoubleType()
    return found if isinstance(found, (T.LongType, T.BooleanType)) else T.StringType()


def infer_record_schema(archive: DataFrame) -> T.StructType:
    """One schema that covers every document of `archive` (column doc).

    A path that holds only objects becomes a struct with every key seen, one that holds
    only arrays an array whose elements are typed together, and one that holds only
    scalars the type covering them; any mix is text. Nulls fit every type. Keys are told
    apart by case. The types are merged map-side, so only one schema per task is shuffled.
    """
    spark = archive.sparkSession
    allow_repeated_keys(spark)
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")  # else the merge would take keys that differ in case for one
    try:
        merged = archive.select(F.schema_of_variant_agg(F.try_parse_json("doc"))).first()[0]
    finally:
        spark.conf.set(setting, before)
    # Names in back quotes may hold anything, so they are passed over.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged or "VOID")
    found = T.DataType.fromDDL(ddl)
    return _column_type(found) if isinstance(found, T.StructType) else T.StructType([])


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Write `schema` to the new folder `path`."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that `save_schema` wrote to `path`."""
    return T.StructType.fromJson(json.loads(spark.read.text(path, wholetext=True).first()[0]))


def read_documents(archive: DataFrame, schema: T.StructType) -> DataFrame:
    """_id and record, the document as a struct of typed nested columns.

    Fields that differ only in case are selected by name under spark.sql.caseSensitive.
    Under a schema inferred from other documents, unknown keys are ignored and values of
    another type are null. A null document gives a null record.
    """
    return archive.select("_id", F.from_json("doc", schema, STRICT_JSON).alias("record"))
