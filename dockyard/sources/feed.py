"""The order feed: JSON-lines messages with their file, line number and arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.jsonlines import parse_json_lines

ORDER_FIELDS = ["order_id", "customer_id", "order_ts", "status", "total_amount", "currency"]


def parse_lines(df: DataFrame, line_col: str = "line", fields: list[str] = ORDER_FIELDS) -> DataFrame:
    """Add ``_blank``, ``_valid`` and one text column per field (NULL unless valid)."""
    return parse_json_lines(df, line_col, fields)


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Non-empty lines that are not one strict JSON object, with file and line number."""
    checked = parse_json_lines(feed.select("file_name", "line_number", "line"), "line", [])
    return checked.filter(~F.col("_blank") & ~F.col("_valid")).select("file_name", "line_number", "line")


def malformed_json_lines_job(spark, tables_dir: str) -> DataFrame:
    from dockyard.sources.tables import read_table
    return malformed_lines(read_table(spark, tables_dir, "order_feed"))
