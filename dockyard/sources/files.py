"""File readers for deliveries: CSV with a header, JSON lines, and a manifest.

Every column is read as text; typing is the cleaning step's job. The reader is
chosen by the path's suffix, case-insensitively, and anything but ``.csv`` or
``.jsonl`` is refused before Spark is asked to read it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.jsonlines import parse_json_lines
from dockyard.sources.feed import malformed_lines

READERS = {".csv": "csv", ".jsonl": "jsonl"}


class UnsupportedFileType(ValueError):
    pass


class MalformedLine(ValueError):
    pass


def format_for(path: str) -> str:
    """``csv`` or ``jsonl`` by the lowercased suffix; any other suffix is an error."""
    suffix = os.path.splitext(path.rstrip("/"))[1]
    fmt = READERS.get(suffix.lower())
    if fmt is None:
        raise UnsupportedFileType(f"unsupported file type {suffix or '(none)'!r} for {path}")
    return fmt


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header into text columns, bound by header name.

    Quoted fields may hold commas and doubled quotes. Only empty fields are
    NULL; tokens such as ``NA`` stay text. Files known to hold newlines inside
    quotes need ``multi_line``; each of them is then read by one task.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
          .option("multiLine", multi_line).option("mode", "FAILFAST").csv(path))
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select(*columns)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_number`` (from 1) and ``line`` of text files.

    Files are read in parallel pieces. Lines are counted per piece first, which
    tells at which line each piece begins.
    """
    lines = (spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                                          F.col("_metadata.file_block_start").alias("_start"))
             .withColumn("_id", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return lines.join(pieces, ["file_name", "_start"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_number"), "line")


def jsonl_scan(spark: SparkSession, path: str, fields: list[str], on_malformed: str = "fail") -> DataFrame:
    """Read JSON lines into one text column per declared field.

    Empty lines are skipped. A line that is not one strict JSON object stops the
    read with its file, number and text. With ``on_malformed="drop"`` such lines
    are left out; :func:`dockyard.sources.feed.malformed_lines` lists them from
    :func:`numbered_lines`.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    if on_malformed == "fail":
        bad = malformed_lines(numbered_lines(spark, path)).orderBy("file_name", "line_number").first()
        if bad:
            raise MalformedLine(f"{bad['file_name']}, line {bad['line_number']}: not one JSON object: {bad['line'][:200]!r}")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_json_lines(lines, "line", fields).filter("_valid").select(*fields)


def read_by_extension(spark: SparkSession, path: str, fields: list[str] | None = None, multi_line: bool = False,
                      on_malformed: str = "fail") -> tuple[str, DataFrame]:
    """Pick the reader by suffix and read ``path``: returns (format, frame)."""
    fmt = format_for(path)
    if fmt == "csv":
        return fmt, csv_scan(spark, path, multi_line=multi_line)
    if not fields:
        raise ValueError("JSON lines need the declared field list")
    return fmt, jsonl_scan(spark, path, fields, on_malformed)


def ingest_manifest(spark: SparkSession, manifest: dict[str, str], fields: dict[str, list[str]] | None = None,
                    multi_line: bool = False, on_malformed: str = "fail") -> dict[str, DataFrame]:
    """Read every manifest entry (table name to path) in order, all columns as text.

    Every path is looked up through Spark first, so a missing file or an
    unsupported suffix fails the whole ingest before anything is read.
    """
    fields = fields or {}
    for name, path in manifest.items():
        format_for(path)
        try:
            spark.read.text(path)
        except AnalysisException as e:
            raise FileNotFoundError(f"{name}: {path} can't be read: {e.getCondition()}") from e
    return {name: read_by_extension(spark, path, fields.get(name), multi_line, on_malformed)[1] for name, path in manifest.items()}


def rows_read(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ingested table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_read")).select(
        F.lit(name).alias("table_name"), "rows_read") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
