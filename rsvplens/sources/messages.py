"""The message log as a source and a sink.

A topic is read either from a Kafka cluster (format `kafka`, when its
connector is on the class path) or from a folder of Parquet files holding
envelope rows, which stands in for a topic in tests and backfills. Both give
the same columns: key, value, topic, partition, offset, timestamp,
timestampType.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import ENVELOPE, LIVE_TOPIC
from ..session import path_exists
from .tables import named_tables


@dataclass
class TopicSource:
    """Where to read a topic from.

    format 'kafka': `location` is the bootstrap servers; 'files': a folder of
    envelope Parquet files, or with `pattern` the tables of that name in it, each of
    which is a file or a folder of files.

    `starting` is 'earliest', 'latest' or the next offset by partition. Kafka keeps where
    'latest' was in the stream's checkpoint; a folder keeps it in the new folder
    `positions`, where a restart finds it again.
    """

    format: str
    location: str
    topic: str = LIVE_TOPIC
    starting: str | dict = "earliest"
    max_per_trigger: int | None = None
    pattern: str | None = None
    positions: str | None = None
    options: dict = field(default_factory=dict)


def _kafka_offsets(topic: str, starting) -> str:
    import json
    if isinstance(starting, dict):
        return json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})
    return starting


def _end_positions(spark: SparkSession, source: TopicSource) -> dict[int, int]:
    """The next offset of every partition at the first start, which is when it is written down.
    Partitions that appear later are not among them, and so are read from their beginning."""
    if not source.positions:
        raise ValueError("a folder source that starts at 'latest' needs a folder for its positions")
    if not path_exists(spark, f"{source.positions}/_SUCCESS"):
        held = read_messages(spark, replace(source, starting="earliest"), streaming=False)
        ends = held.groupBy("partition").agg((F.max("offset") + 1).alias("position"))
        ends.coalesce(1).write.mode("overwrite").parquet(source.positions)
    return {r["partition"]: r["position"] for r in spark.read.parquet(source.positions).collect()}


def read_messages(spark: SparkSession, source: TopicSource, streaming: bool = True) -> DataFrame:
    """Envelope rows of one topic, unchanged: nothing decoded, filtered or
    deduplicated. Other topics sharing the files never appear."""
    if source.format == "kafka":
        reader = spark.readStream if streaming else spark.read
        r = (reader.format("kafka").option("kafka.bootstrap.servers", source.location)
             .option("subscribe", source.topic)
             .option("startingOffsets", _kafka_offsets(source.topic, source.starting)))
        if streaming and source.max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        for k, v in source.options.items():
            r = r.option(k, v)
        df = r.load().select(*[f.name for f in ENVELOPE.fields])
    else:
        reader = spark.readStream.schema(ENVELOPE) if streaming else spark.read.schema(ENVELOPE)
        if streaming and source.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.parquet(named_tables(source.location, source.pattern) if source.pattern else source.location)
    df = df.filter(F.col("topic") == source.topic)
    starting = source.starting
    if starting == "latest" and source.format != "kafka":
        starting = _end_positions(spark, source)
    if isinstance(starting, dict) and starting and source.format != "kafka":
        # Plain comparisons reach the Parquet scan, which then skips what lies before them.
        unread = ~F.col("partition").isin([int(p) for p in starting])
        for p, o in starting.items():
            unread = unread | ((F.col("partition") == int(p)) & (F.col("offset") >= int(o)))
        df = df.filter(unread)
    return df


def as_messages(df: DataFrame, text_col: str, topic: str) -> DataFrame:
    """Unkeyed messages whose value is the UTF-8 bytes of `text_col`, unchanged."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(text_col).cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def publish_messages(df: DataFrame, text_col: str, topic: str, sink_format: str, location: str,
                     options: dict | None = None) -> None:
    """Writes `df` as messages of `topic`: to Kafka (`location` = bootstrap
    servers; the broker assigns partition, offset and timestamp) or to a
    folder of envelope Parquet files, which `read_messages` takes as a topic."""
    msgs = as_messages(df, text_col, topic)
    if sink_format == "kafka":
        w = msgs.write.format("kafka").option("kafka.bootstrap.servers", location).option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        # Every task writes a partition of its own; offsets go on after those already there.
        spark = df.sparkSession
        end = 0
        if path_exists(spark, location):
            end = spark.read.parquet(location).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
        place = F.monotonically_increasing_id()
        (msgs.withColumn("partition", F.shiftright(place, 33).cast("int"))
         .withColumn("offset", place.bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(end))
         .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
         .write.mode("append").parquet(location))
