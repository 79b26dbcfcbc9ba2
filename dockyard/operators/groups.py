"""Groups of members that share values, directly or through other members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import write_and_read


def connected_groups(links: DataFrame, member: str, value: str) -> DataFrame:
    """The smallest member of each member's group, as ``member`` and ``first_member``.

    ``links`` has one row per member and value; rows with a NULL are ignored.
    Only members that share a value with another are returned.

    In each pass a value takes the smallest group of its members, a member the
    smallest of its values, and then the group that this one belongs to by now. So
    the members of a value never meet each other: a value that a third of
    all members share costs one row per member. Passes go on until nothing changes;
    the last step makes their number grow with the logarithm of a chain's length.
    """
    pairs = links.select(F.col(member).alias("member"), F.col(value).alias("value")).dropna().distinct()
    shared = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("value")
    pairs = write_and_read(pairs.join(shared, "value"), "groups")
    groups = write_and_read(pairs.select("member", F.col("member").alias("first_member"), F.lit(True).alias("moved")).distinct(), "groups")
    while not groups.filter("moved").isEmpty():
        least = pairs.join(groups, "member").groupBy("value").agg(F.min("first_member").alias("least"))
        near = pairs.join(least, "value").groupBy("member").agg(F.min("least").alias("near"))
        ahead = near.select(F.col("member").alias("near"), F.col("near").alias("further"))
        groups = write_and_read(
            near.join(ahead, "near").join(groups, "member")
            .select("member", F.col("further").alias("first_member"), (F.col("further") < F.col("first_member")).alias("moved")), "groups")
    return groups.select(F.col("member").alias(member), "first_member")
