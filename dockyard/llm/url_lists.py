"""Judge web captures by the URL list that was in force when they were fetched.

A list changes over time: hosts are added, cleared and added again. Its dated
entries become intervals of validity, and every capture is matched with the
entries that were valid on its day. An update of the list thus never changes the
verdict on older captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without a final dot; null if there is none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), "\\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``blocked``, ``valid_from`` and ``valid_to`` (excluded, null if open).

    ``entries`` has ``host``, ``blocked`` and the date ``listed_on``. Each entry
    holds until the next one for the same host. Of several on one day, blocking
    wins. A host has one state per day at most, so however many entries it has,
    its history is short. Entries without host, state or date are passed over.
    """
    daily = (entries.select(F.regexp_replace(F.lower(F.trim("host")), "\\.+$", "").alias("host"), "blocked", F.col("listed_on").cast("date").alias("valid_from"))
             .dropna().filter("host <> ''").groupBy("host", "valid_from").agg(F.max("blocked").alias("blocked")))
    return daily.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("host").orderBy("valid_from")))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with the list's verdict on the day of each fetch.

    An entry for a host also covers the hosts below it, and the entry for the
    longest host decides. Adds ``host``, ``blocked``, ``rule`` (the host that
    the entry names) and ``listed_on``; columns of these names are replaced.
    Captures without a host or day, and those that no entry covers, are not
    blocked and have no rule. Every capture gives one row, repeated or not; an
    empty table gives an empty result, and an empty list blocks nothing.
    """
    kept = [c for c in captures.columns if c not in ("host", "blocked", "rule", "listed_on")]
    seen = captures.select(*kept, host_of(F.col(url)).alias("host"), F.col(fetched_on).cast("date").alias("_day"))
    # A host that many captures share is judged once for each day.
    days = seen.select("host", "_day").dropna().distinct()
    parts = F.split("host", "\\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    covering = days.withColumn("rule", F.explode(above)).join(
        validity_intervals(entries).withColumnRenamed("host", "rule"), "rule").filter(
        (F.col("valid_from") <= F.col("_day")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to"))))
    verdicts = covering.groupBy("host", "_day").agg(
        F.max_by(F.struct("blocked", "rule", F.col("valid_from").alias("listed_on")), F.length("rule")).alias("v")).select("host", "_day", "v.*")
    return seen.join(verdicts, ["host", "_day"], "left").select(
        *kept, "host", F.coalesce("blocked", F.lit(False)).alias("blocked"), "rule", "listed_on")
