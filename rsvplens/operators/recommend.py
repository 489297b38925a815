"""Groups that members may like, judged by where the members of their own groups also go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_likeness(attends: DataFrame) -> DataFrame:
    """group_id, other and likeness, in both directions, for groups that share a member.

    `attends` has one row per member_id and group_id. The likeness is the number of members
    attending both, divided by the number attending at least one of the two.
    """
    size = attends.groupBy("group_id").agg(F.count("*").alias("size"))
    pairs = attends.join(attends.select("member_id", F.col("group_id").alias("other")), "member_id").where("group_id < other")
    both = pairs.groupBy("group_id", "other").agg(F.count("*").alias("both"))
    likeness = F.col("both") / (F.col("size") + F.col("other_size") - F.col("both"))
    alike = both.join(size, "group_id").join(size.select(F.col("group_id").alias("other"), F.col("size").alias("other_size")), "other").select(
        "group_id", "other", likeness.alias("likeness"))
    ends = F.array(F.struct("group_id", "other", "likeness"), F.struct(F.col("other").alias("group_id"), F.col("group_id").alias("other"), "likeness"))
    return alike.select(F.inline(ends))


def near_groups(answered: DataFrame, alike: DataFrame, most: int) -> DataFrame:
    """The groups like each attended one (member_id, group_id, other, likeness) that can be among the
    member's `most` best suggestions.

    A member who has answered n groups needs only the first n + `most` of them: at most n of
    these are answered, and the others come before any later one.
    """
    by_likeness = Window.partitionBy("group_id").orderBy(F.desc("likeness"), "other")
    placed = alike.withColumn("place", F.row_number().over(by_likeness)).withColumn("digits", F.length(F.bin("place")))
    needed = answered.groupBy("member_id").agg((F.count("*") + most).alias("needed"))
    # Joined by the binary digits of the place as well, so that places far beyond the needed ones are never paired.
    attended = answered.where("attends").select("member_id", "group_id").join(needed, "member_id").withColumn(
        "digits", F.explode(F.sequence(F.lit(1), F.length(F.bin("needed")))))
    return attended.join(placed, ["group_id", "digits"]).where("place <= needed")


def recommend_groups(answered: DataFrame, alike: DataFrame, most: int = 5) -> DataFrame:
    """Up to `most` groups for each member: member_id, rank, group_id, likeness, because_of.

    `answered` has one row per member_id and group_id, with `attends` for groups that the
    member said yes to; `alike` is what `group_likeness` returns. Groups that the member has
    answered at all are not suggested. A suggestion counts by the likest group that the
    member attends, because_of (of equally like ones the smallest id); ties between
    suggestions go to the smaller id.
    """
    near = near_groups(answered, alike, most)
    best = near.groupBy("member_id", F.col("other").alias("candidate")).agg(
        F.max(F.struct("likeness", (-F.col("group_id")).alias("because"))).alias("best"))
    new = best.join(answered.select("member_id", F.col("group_id").alias("candidate")), ["member_id", "candidate"], "left_anti")
    order = Window.partitionBy("member_id").orderBy(F.desc("best.likeness"), "candidate")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "member_id", "rank", F.col("candidate").alias("group_id"), F.col("best.likeness").alias("likeness"),
        (-F.col("best.because")).alias("because_of"))
