"""Data-quality reports and constraint checks over deliveries and stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import (empty_to_null, normalize_email, normalize_status, parse_decimal,
                                parse_utc_date, parse_utc_timestamp, parse_whole_int)
from dockyard.operators.checks import (count_check_failures, count_nulls, key_text,
                                       missing_references, repeated_or_stored_keys,
                                       rows_with_shared_value)
from dockyard.operators.dedup import keep_first_per_group
from dockyard.operators.keys import distinct_keys, mark_has_parent, orphans
from dockyard.operators.profile import column_profile, repeated_rows_summary, row_counts
from dockyard.plans.specs import LANDING_TABLES
from dockyard.sources.tables import read_table

RAW_TABLES = {"customers": "raw_customers", "orders": "raw_orders", "order_items": "raw_order_items"}
LANDED_TABLES = {"customers": "landed_customers", "orders": "landed_orders", "order_items": "landed_order_items"}


def duplicate_customers_by_email(customers: DataFrame) -> DataFrame:
    """Customer rows sharing an email when case is ignored (not trimmed), with
    their ids ordered by signup date then id, NULLs last."""
    signup = parse_utc_date("signup_date") if dict(customers.dtypes)["signup_date"] == "string" \
        else F.col("signup_date")
    rows = customers.select(F.lower("email").alias("email_lower"), signup.alias("_sd"),
                            F.col("customer_id").cast("bigint").alias("_id"))
    entry = F.struct(F.col("_sd").isNull().alias("a"), F.col("_sd").alias("b"),
                     F.col("_id").isNull().alias("c"), F.col("_id").alias("d"))
    # Most emails occur once; only the others are gathered into lists.
    shared = rows.groupBy("email_lower").count().filter("count > 1").select(F.col("email_lower").alias("_shared"))
    groups = rows.join(shared, F.col("email_lower").eqNullSafe(F.col("_shared")), "left_semi").groupBy("email_lower").agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        F.min("_sd").alias("earliest_signup_date"),
        F.array_sort(F.collect_list(entry)).alias("_ids"))
    return (groups
            .select("email_lower", F.col("duplicate_count").cast("int").alias("duplicate_count"),
                    "earliest_signup_date",
                    F.transform("_ids", lambda s: s["d"]).alias("customer_ids"))
            .orderBy(F.col("duplicate_count").desc(), F.col("email_lower").asc_nulls_last()))


def orders_missing_customers(orders: DataFrame, customer_sources: list[DataFrame]) -> DataFrame:
    """Orders whose customer id matches no customer in any source (NULL never
    matches), ordered by parsed order time, NULLs last."""
    keys = distinct_keys([c.select(F.col("customer_id").cast("bigint").alias("customer_id"))
                          for c in customer_sources], ["customer_id"])
    missing = orphans(orders, "customer_id", keys, "customer_id")
    ts = parse_utc_timestamp("order_ts") if dict(orders.dtypes)["order_ts"] == "string" else F.col("order_ts")
    return missing.orderBy(ts.asc_nulls_last(), F.col("order_id").asc_nulls_last()).select(*orders.columns)


def orphan_order_items(items: DataFrame, order_sources: list[DataFrame]) -> DataFrame:
    keys = distinct_keys([o.select(F.col("order_id").cast("bigint").alias("order_id"))
                          for o in order_sources], ["order_id"])
    return orphans(items, "order_id", keys, "order_id").select(*items.columns)


def order_status_changes(raw_orders: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Re-delivered orders whose mapped status differs from the stored one."""
    stored = stored_orders.select("order_id", F.col("status").alias("stored_status"))
    delivered = raw_orders.select("order_id", normalize_status("status").alias("delivered_status"))
    joined = delivered.join(stored, "order_id", "inner")
    differs = F.col("delivered_status").isNull() | (F.col("delivered_status") != F.col("stored_status"))
    return joined.filter(differs).select("order_id", "stored_status", "delivered_status").distinct()


def split_by_parent(child: DataFrame, child_cols: list[str], key: str, parents: DataFrame,
                    parent_key: str) -> DataFrame:
    keys = distinct_keys([parents.select(F.col(parent_key).cast("bigint").alias("_k"))], ["_k"])
    return mark_has_parent(child.select(*child_cols), key, keys, "_k", flag="has_parent")


def dedup_customers_keep_earliest(raw: DataFrame) -> DataFrame:
    """One row per normalised email (NULL emails left out): the earliest signup,
    ties by id, then the other columns, NULLs last; with the group's row count."""
    rows = raw.select(normalize_email("email").alias("email"),
                      F.col("customer_id").cast("bigint").alias("customer_id"),
                      parse_utc_date("signup_date").alias("signup_date"),
                      F.col("full_name"), F.col("country_code"), F.col("is_active"),
                      F.col("signup_date").alias("_signup_text"))
    order = ["signup_date", "customer_id", "full_name", "country_code", "is_active", "_signup_text"]
    first = keep_first_per_group(rows, "email", order, count_col="group_rows")
    return first.select("email", "customer_id", "signup_date", "full_name",
                        F.col("group_rows").cast("bigint").alias("group_rows"))


def typed_for_checks(name: str, raw: DataFrame) -> DataFrame:
    """A delivery typed as the not-null check sees it ('' is NULL)."""
    def text(c):
        return empty_to_null(F.col(c))
    if name == "customers":
        return raw.select("customer_id", text("email").alias("email"),
                          parse_utc_date("signup_date").alias("signup_date"))
    if name == "orders":
        return raw.select("order_id", "customer_id", parse_utc_timestamp("order_ts").alias("order_ts"),
                          text("status").alias("status"))
    return raw.select("order_id", "line_no", text("sku").alias("sku"),
                      parse_whole_int("quantity").alias("quantity"),
                      parse_decimal("unit_price").alias("unit_price"))


def not_null_violations(tables: dict[str, DataFrame], typed: bool = True) -> DataFrame:
    """One row per required landing column with its NULL count."""
    parts = []
    for spec in LANDING_TABLES:
        df = typed_for_checks(spec.name, tables[spec.name]) if typed else tables[spec.name]
        parts.append(count_nulls(df, spec.required,
                                 lambda c, t=spec.name: {"table_name": t, "column_name": c}))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_expression_violations(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                parse: bool = True) -> DataFrame:
    """Rows failing each landing CHECK expression; a NULL result passes."""
    qty = parse_whole_int("quantity") if parse else F.col("quantity")
    price = parse_decimal("unit_price") if parse else F.col("unit_price")
    parts = [
        count_check_failures(customers, {"email_lowercase": F.col("email") == F.lower("email")}),
        count_check_failures(orders, {"status_allowed": F.col("status").isin(
            "placed", "shipped", "cancelled", "refunded")}),
        count_check_failures(items, {"quantity_positive": qty > 0, "unit_price_nonnegative": price >= 0}),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_conflicts(batches: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Key values repeated within a delivery or already stored."""
    parts = []
    for spec in LANDING_TABLES:
        keys = list(spec.primary_key)
        found = repeated_or_stored_keys(batches[spec.name].select(*keys), keys,
                                        stored.get(spec.name).select(*keys) if spec.name in stored else None)
        parts.append(found.select(F.lit(spec.name).alias("table_name"), key_text(keys).alias("key_value"),
                                  F.col("batch_rows").cast("bigint").alias("batch_rows"), "stored"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def unique_email_conflicts(raw_customers: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Normalised emails on two or more delivered rows or already stored."""
    rows = raw_customers.select(normalize_email("email").alias("email"), "customer_id") \
        .filter(F.col("email").isNotNull())
    counts = rows.groupBy("email").agg(F.count(F.lit(1)).alias("batch_rows"),
                                       F.count_distinct("customer_id").alias("distinct_ids"))
    if stored is not None:
        emails = stored.select("email").filter(F.col("email").isNotNull()).distinct().withColumn("_s", F.lit(True))
        counts = counts.join(emails, "email", "left")
        counts = counts.withColumn("stored", F.coalesce(F.col("_s"), F.lit(False))).drop("_s")
    else:
        counts = counts.withColumn("stored", F.lit(False))
    return counts.filter((F.col("batch_rows") > 1) | F.col("stored")).select(
        "email", F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"), "stored")


def foreign_key_gaps(raw: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Distinct delivered child keys that reference no delivered or stored parent."""
    def gaps(relation, child, child_col, parents, parent_col):
        keys = distinct_keys([p.select(F.col(parent_col).cast("bigint").alias("_pk")) for p in parents], ["_pk"])
        missing = missing_references(child.select(F.col(child_col).cast("bigint").alias("_ck")), "_ck", keys, "_pk")
        return missing.groupBy("_ck").agg(F.count(F.lit(1)).alias("child_rows")).select(
            F.lit(relation).alias("relation"), F.col("_ck").alias("child_key"),
            F.col("child_rows").cast("bigint").alias("child_rows"))
    return gaps("orders.customer_id", raw["orders"], "customer_id",
                [raw["customers"], stored["customers"]], "customer_id").unionByName(
        gaps("order_items.order_id", raw["order_items"], "order_id",
             [raw["orders"], stored["orders"]], "order_id"))


def audit_landing(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared constraint of the landing tables, with its violation count."""
    parts = [not_null_violations(tables, typed=False).select(
        F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("constraint_name"),
        "violations")]
    parts.append(check_expression_violations(tables["customers"], tables["orders"], tables["order_items"],
                                             parse=False).select(
        F.concat(F.lit("check:"), F.col("check_name")).alias("constraint_name"), "violations"))
    for spec in LANDING_TABLES:
        parts.append(rows_with_shared_value(tables[spec.name], list(spec.primary_key))
                     .select(F.lit(f"primary_key:{spec.name}").alias("constraint_name"), "violations"))
    parts.append(rows_with_shared_value(tables["customers"], ["email"])
                 .select(F.lit("unique:customers.email").alias("constraint_name"), "violations"))
    for spec in LANDING_TABLES:
        for col, (parent, parent_col) in spec.foreign_keys.items():
            missing = missing_references(tables[spec.name], col, tables[parent], parent_col)
            parts.append(missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                         .select(F.lit(f"foreign_key:{spec.name}.{col}").alias("constraint_name"), "violations"))
    return reduce(lambda a, b: a.unionByName(b), parts)


# Jobs over a folder of tables -------------------------------------------------------------

def _raw(spark, tables_dir):
    return {k: read_table(spark, tables_dir, v) for k, v in RAW_TABLES.items()}


def _landed(spark, tables_dir):
    return {k: read_table(spark, tables_dir, v) for k, v in LANDED_TABLES.items()}


def duplicate_customers_by_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customers_by_email(read_table(spark, tables_dir, "raw_customers"))


def orders_missing_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_missing_customers(read_table(spark, tables_dir, "raw_orders"),
                                    [read_table(spark, tables_dir, "raw_customers"),
                                     read_table(spark, tables_dir, "landed_customers")])


def orphan_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_order_items(read_table(spark, tables_dir, "raw_order_items"),
                              [read_table(spark, tables_dir, "raw_orders"),
                               read_table(spark, tables_dir, "landed_orders")])


def order_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_changes(read_table(spark, tables_dir, "raw_orders"),
                                read_table(spark, tables_dir, "landed_orders"))


def split_orders_by_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_by_parent(read_table(spark, tables_dir, "raw_orders"), ["order_id", "customer_id"],
                           "customer_id", read_table(spark, tables_dir, "raw_customers"), "customer_id")


def split_items_by_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_by_parent(read_table(spark, tables_dir, "raw_order_items"), ["order_id", "line_no"],
                           "order_id", read_table(spark, tables_dir, "raw_orders"), "order_id")


def dedup_customers_keep_earliest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_customers_keep_earliest(read_table(spark, tables_dir, "raw_customers"))


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_null_violations(_raw(spark, tables_dir))


def check_expression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return check_expression_violations(raw["customers"], raw["orders"], raw["order_items"])


def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_key_conflicts(_raw(spark, tables_dir), _landed(spark, tables_dir))


def check_unique_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_email_conflicts(read_table(spark, tables_dir, "raw_customers"),
                                  read_table(spark, tables_dir, "landed_customers"))


def check_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_key_gaps(_raw(spark, tables_dir), _landed(spark, tables_dir))


def audit_landing_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_landing(_landed(spark, tables_dir))


def raw_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [column_profile(read_table(spark, tables_dir, t), t) for t in RAW_TABLES.values()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_delivery_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["raw_customers", "raw_orders", "raw_order_items", "marketing_contacts"]
    parts = [repeated_rows_summary(read_table(spark, tables_dir, t), t) for t in names]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["raw_customers", "raw_orders", "raw_order_items", "order_feed", "marketing_contacts",
             "landed_customers", "landed_orders", "landed_order_items"]
    return row_counts({t: read_table(spark, tables_dir, t) for t in names})


HOT_KEY_COLUMNS = [("raw_customers", "email"), ("raw_orders", "customer_id"), ("raw_order_items", "order_id"),
                   ("raw_order_items", "sku")]


def hot_keys(df: DataFrame, column: str, table_name: str, k: int = 5) -> DataFrame:
    """The k values of ``column`` on the most rows (NULL counts as a value), with
    their share of the table, ties by value; the groups a join or aggregation on
    this key would put into one task."""
    counts = df.groupBy(F.col(column).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("key_value").asc_nulls_first()).limit(k)
    return top.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "key_value",
        F.col("rows").cast("bigint").alias("rows"), (F.col("rows") / total).alias("share"))


def hot_key_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Emails are grouped as the cleaning groups them, so spellings don't hide a hot one.
    parts = [hot_keys(read_table(spark, tables_dir, t).select(normalize_email(c).alias(c) if c == "email" else c), c, t) for t, c in HOT_KEY_COLUMNS]
    return reduce(lambda a, b: a.unionByName(b), parts)
