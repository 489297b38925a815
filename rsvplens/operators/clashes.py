"""Events close to each other in place and time.

Events are sorted into boxes of space and time twice as wide as the allowed distance, so
that an event's surroundings touch two boxes in each direction. Space is measured in three
dimensions through the globe, where the date line and the poles are like any other place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def events_with_place(answers: DataFrame) -> DataFrame:
    """event_id, event_time, expected, lat and lon of the events among latest `answers` whose
    time and place are known. The time is the latest one named, the place that of the newest
    answer with valid coordinates; expected counts everyone coming, and their guests."""
    placed = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    events = answers.where("event_id is not null").groupBy("event_id").agg(
        F.max("event_time").alias("event_time"), F.sum(F.when(F.col("coming"), 1 + F.col("guests")).otherwise(0)).alias("expected"),
        F.max(F.when(placed, F.struct("m_time", "rsvp_id", "lat", "lon"))).alias("place"))
    return events.where("event_time is not null and place is not null").select("event_id", "event_time", "expected", "place.lat", "place.lon")


def _km(a: str, b: str) -> Column:
    """Great-circle distance between the places with prefixes `a` and `b`."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.radians(F.col(f"{a}.lon") - F.col(f"{b}.lon"))
    h = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def clashing_events(events: DataFrame, coming: DataFrame, max_km: float = 10.0, max_minutes: int = 120) -> DataFrame:
    """Pairs of `events` (as `events_with_place` returns them) at most `max_km` and
    `max_minutes` apart: event_a and event_b, the smaller id first, minutes, km, expected_a,
    expected_b and shared, how many members are coming to both.

    `coming` has one row per event_id and member_id.
    """
    width = 2 * 60_000 * max_minutes
    reach = max_km * 1.001  # so that rounding puts no pair out of reach
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    boxes = [F.floor(EARTH_KM * x / (2 * reach)) for x in axes]
    halves = [F.pmod(EARTH_KM * x, F.lit(2 * reach)) < reach for x in axes]
    # Whole numbers, as doubles would not tell far-off times apart.
    boxes.append(F.expr(f"event_time div {width} - if(event_time % {width} < 0, 1, 0)"))
    halves.append(F.pmod("event_time", F.lit(width)) < width // 2)
    names = ["x", "y", "z", "t"]
    event = F.struct("event_id", "event_time", "expected", "lat", "lon")
    own = events.select(event.alias("a"), *(b.alias(n) for b, n in zip(boxes, names)))
    around = reduce(lambda df, n: df.withColumn(n, F.explode(F.when(F.col(f"{n}_low"), F.array(F.col(n) - 1, F.col(n))).otherwise(
        F.array(F.col(n), F.col(n) + 1)))), names, events.select(
        event.alias("b"), *(b.alias(n) for b, n in zip(boxes, names)), *(h.alias(f"{n}_low") for h, n in zip(halves, names))))
    minutes = F.abs(F.col("a.event_time") - F.col("b.event_time")) / 60_000
    near = own.join(around, names).where("a.event_id < b.event_id").select("a", "b", minutes.alias("minutes"), _km("a", "b").alias("km")).where(
        (F.col("minutes") <= max_minutes) & (F.col("km") <= max_km))
    pairs = near.select(F.col("a.event_id").alias("event_a"), F.col("b.event_id").alias("event_b"), "minutes", "km",
                        F.col("a.expected").alias("expected_a"), F.col("b.expected").alias("expected_b"))
    both = pairs.select("event_a", "event_b").join(coming.withColumnRenamed("event_id", "event_a"), "event_a").join(
        coming.withColumnRenamed("event_id", "event_b"), ["event_b", "member_id"]).groupBy("event_a", "event_b").agg(F.count("*").alias("shared"))
    return pairs.join(both, ["event_a", "event_b"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
