"""Tables that a stream writes batch by batch, each batch as a partition of its own."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt at the same
    batch and leaving other batches alone."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of all batches; none before the first batch is written.

    ``columns`` is their schema, so a table whose batches were all empty reads
    as an empty table.
    """
    schema = f"{columns}, {BATCH} bigint"
    try:
        return spark.read.schema(schema).parquet(path).drop(BATCH)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
