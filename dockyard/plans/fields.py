"""Field-level jobs: one cleaning step applied to a whole delivery, row for row.

These expose each step of the table pipelines on its own, so it can be run,
inspected and tested in isolation. None of them removes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import (ALLOWED_STATUSES, empty_to_null, fit_char, is_valid_email,
                                normalize_email, normalize_status, parse_boolean, parse_decimal,
                                parse_utc_date, parse_utc_timestamp, parse_whole_int)
from dockyard.sources.tables import read_table


def default_invalid(status: F.Column, allowed: tuple[str, ...] = ALLOWED_STATUSES,
                    default: str | None = None) -> F.Column:
    """Values outside ``allowed`` (NULL included) become ``default``.

    A missing default is an error even when every value would be allowed.
    """
    if default is None:
        raise ValueError("default must be given when invalid values are replaced")
    return F.when(F.coalesce(status.isin(*allowed), F.lit(False)), status).otherwise(F.lit(default))


def normalize_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_customers")
    return df.select("customer_id", F.col("email").alias("email_raw"), normalize_email("email").alias("email"))


def timestamps_to_utc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_orders")
    return df.select("order_id", F.col("order_ts").alias("order_ts_raw"),
                     parse_utc_timestamp("order_ts").alias("order_ts"))


def coerce_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_order_items")
    return df.select("order_id", "line_no", parse_whole_int("quantity").alias("quantity"),
                     parse_decimal("unit_price").alias("unit_price"))


def coerce_signup_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_customers")
    return df.select("customer_id", F.col("signup_date").alias("signup_date_raw"),
                     parse_utc_date("signup_date").alias("signup_date"))


def map_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_orders")
    return df.select("order_id", F.col("status").alias("status_raw"), normalize_status("status").alias("status"))


def default_invalid_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_orders")
    return df.select("order_id", F.col("status").alias("status_raw"),
                     default_invalid(normalize_status("status"), default="invalid").alias("status"))


def repair_price_sign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_order_items")
    return df.select("order_id", "line_no", F.col("unit_price").alias("unit_price_raw"),
                     F.abs(parse_decimal("unit_price")).alias("unit_price"))


def conform_customer_types(df: DataFrame) -> DataFrame:
    """Delivered customer text to landing types, naming the columns whose
    non-empty value could not be converted (in table column order)."""
    given = {c: empty_to_null(F.col(c).cast("string")) for c in
             ("customer_id", "email", "full_name", "signup_date", "country_code", "is_active")}
    customer_id = F.col("customer_id").cast("string")
    typed = {
        "customer_id": empty_to_null(customer_id).try_cast("bigint").try_cast("int"),
        "email": given["email"],
        "full_name": given["full_name"],
        "signup_date": parse_utc_date(given["signup_date"]),
        "country_code": fit_char(given["country_code"], 2),
        "is_active": parse_boolean(given["is_active"]),
    }
    bad = F.array_compact(F.array(*[F.when(given[c].isNotNull() & typed[c].isNull(), F.lit(c))
                                    for c in typed]))
    return df.select(*[typed[c].alias(c) for c in typed], bad.alias("bad_columns"))


def conform_customer_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_customer_types(read_table(spark, tables_dir, "raw_customers"))


def validate_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_customers")
    email = normalize_email("email")
    return df.select("customer_id", email.alias("email"), is_valid_email(email).alias("is_valid"))


def validate_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_orders")
    mapped = normalize_status("status")
    valid = F.coalesce(mapped.isin(*ALLOWED_STATUSES), F.lit(False))
    return df.select("order_id", F.when(valid, mapped).otherwise(F.col("status")).alias("status"),
                     valid.alias("is_valid"))


def validate_positive_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "raw_order_items")
    quantity = parse_whole_int("quantity")
    return df.select("order_id", "line_no", quantity.alias("quantity"),
                     F.coalesce(quantity > 0, F.lit(False)).alias("is_valid"))
