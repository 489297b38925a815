"""What was known about a group before each of its answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import totals_before


def with_group_history(rows: DataFrame) -> DataFrame:
    """Adds history: the share of label 1 among the rows of the same group_id with a strictly
    smaller m_time, 0.5 where there are none. Neither column may be null.

    Answers given at the same moment do not see each other. Rows are counted per group and
    moment first, and a large group is summed by many tasks (see `totals_before`).
    """
    moments = rows.groupBy("group_id", "m_time").agg(F.count("*").alias("n"), F.sum("label").alias("yes"))
    known = totals_before(moments, ["group_id"], "m_time", ["n", "yes"]).select(
        "group_id", "m_time", F.when(F.col("before_n") > 0, F.col("before_yes") / F.col("before_n")).otherwise(0.5).alias("history"))
    return rows.join(known, ["group_id", "m_time"])


GROUP_HISTORY_SQL = """
SELECT _id, coalesce(avg(label) OVER (PARTITION BY group_id ORDER BY m_time
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.5) AS history
FROM timed_features
"""
