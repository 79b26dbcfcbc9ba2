"""Order messages kept line by line, and each order's status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.jsonlines import parse_json_lines
from dockyard.session import fresh_dir
from dockyard.sources.files import MalformedLine
from dockyard.sources.tables import read_table
from dockyard.streaming.feed import MESSAGE_POSITION, FeedIngest, counts_condition, typed_messages


def order_status_history(feed: DataFrame) -> DataFrame:
    """Each order's statuses as periods without gaps; the last one has no end.

    Messages count as for the current order state and are taken by arrival time,
    then file name, then line number. Those that repeat the status extend its period.
    """
    order = Window.partitionBy("order_id").orderBy(*MESSAGE_POSITION, *FeedIngest.VALUES)
    new = F.coalesce(F.lag("status").over(order) != F.col("status"), F.lit(True)).cast("bigint")
    periods = (typed_messages(feed).filter(counts_condition()).withColumn("_new", new)
               .withColumn("period_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("order_id", "period_no")
               .agg(F.min("status").alias("status"), F.min("received_at").alias("valid_from"), F.count(F.lit(1)).alias("messages")))
    end = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("period_no"))
    return periods.select("order_id", "period_no", "status", "valid_from", end.alias("valid_to"), "messages")


def ingest_lines(feed: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Store the lines of message files and report per file what was found.

    All non-empty lines go to a table at ``path``, as delivered and with file and
    line number; its partition ``valid=false`` holds those that are not one JSON
    object. The report has a row for every file, with its first malformed line.
    With ``strict`` a malformed line raises ``MalformedLine`` before anything is stored.
    """
    position = feed.select("file_name", F.col("line_number").cast("bigint").alias("line_number"), "line")
    lines = parse_json_lines(position, "line", []).filter(~F.col("_blank")).select(*position.columns, F.col("_valid").alias("valid"))
    if strict:
        bad = lines.filter(~F.col("valid")).agg(F.min(F.struct(*position.columns)).alias("first")).first().first
        if bad is not None:
            raise MalformedLine(f"{bad.file_name}, line {bad.line_number} is not a JSON object: {bad.line}")
    lines.write.mode("errorifexists").partitionBy("valid").parquet(path)
    stored = feed.sparkSession.read.schema(lines.schema).parquet(path)
    files = feed.select("file_name").distinct().select("file_name", *[F.lit(None).cast(lines.schema[c].dataType).alias(c)
                                                                      for c in ("line_number", "line", "valid")])
    first = F.min(F.when(~F.col("valid"), F.struct("line_number", "line")))
    return stored.unionByName(files).groupBy("file_name").agg(
        F.count_if("valid").alias("valid_lines"), F.count_if(~F.col("valid")).alias("malformed_lines"), first.alias("_first")
    ).select("file_name", "valid_lines", "malformed_lines", F.col("_first.line_number").alias("first_malformed_line_number"),
             F.col("_first.line").alias("first_malformed_line"))


def order_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_history(read_table(spark, tables_dir, "order_feed"))


def ingest_feed_with_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_lines(read_table(spark, tables_dir, "order_feed"), fresh_dir(spark, "feed_lines"))
