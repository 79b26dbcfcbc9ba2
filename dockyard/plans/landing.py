"""Landing tables, batch loads and report views in the Spark catalog.

The landing namespace holds the three typed tables (customers, orders,
order_items) and a rejects table; the reporting namespace holds the report
views and the stored daily metrics. Parquet tables enforce no keys or checks,
so a load tags every delivered row first (see :mod:`dockyard.plans.cleaning`),
materialises the tagged frames, re-checks the rows it is about to write, and
only then appends, parents first. A failed check writes nothing.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import utc_date
from dockyard.operators import tagging
from dockyard.operators.keys import mentioned_keys, mentioned_rows
from dockyard.plans import cleaning, reports
from dockyard.plans.specs import LANDING_TABLES, SPECS
from dockyard.session import ensure_checkpoint_dir, fresh_dir, session_conf, work_dir

REJECTS_TABLE = "rejects"
METRICS_TABLE = "daily_metrics"
# Delivered text and ascending keys take about a third less room this way than with Spark's default.
COMPRESSION = "zstd"


class ConstraintViolation(RuntimeError):
    pass


class LandingStore:
    """Catalog namespaces for landing tables and reports.

    ``location`` is the folder that holds the namespaces' data; by default a
    ``warehouse`` folder under the shared work folder.

    Landing tables are bucketed by the first column of their key, so that joins on it
    leave stored rows where they are. ``buckets`` belongs to the stored files: a
    location must always be opened with the number it was made with. Take as
    many as a join of the largest table needs tasks.
    """

    def __init__(self, spark: SparkSession, landing: str = "landing", reporting: str = "structured",
                 location: str | None = None, buckets: int = 8):
        self.spark = spark
        self.landing = landing
        self.reporting = reporting
        self.buckets = buckets
        self.location = location or os.path.join(work_dir(spark), "warehouse")

    def name(self, table: str) -> str:
        return f"{self.landing}.{table}"

    def report_name(self, view: str) -> str:
        return f"{self.reporting}.{view}"

    def path(self, namespace: str, table: str) -> str:
        return os.path.join(self.location, f"{namespace}.db", table)

    def create(self) -> None:
        """Create the namespaces and landing tables when absent; never touch existing ones.

        Tables are defined over fixed folders under ``location``, so a new
        session (or a catalog that does not persist) finds the stored rows again
        instead of colliding with them.
        """
        for ns in (self.landing, self.reporting):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} "
                           f"LOCATION '{os.path.join(self.location, ns + '.db')}'")
        for spec in LANDING_TABLES:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({spec.ddl_columns()}) USING parquet "
                           f"OPTIONS (compression '{COMPRESSION}') CLUSTERED BY ({spec.primary_key[0]}) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{self.path(self.landing, spec.name)}'")
        # An empty write makes the folder, so its partitions can be looked up.
        rejects = self.path(self.landing, REJECTS_TABLE)
        (self.spark.createDataFrame([], "table_name string, reason string, raw_json string, delivery string")
         .write.mode("append").partitionBy("delivery").parquet(rejects))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(REJECTS_TABLE)} "
                       f"(table_name STRING, reason STRING, raw_json STRING, delivery STRING) USING parquet "
                       f"OPTIONS (compression '{COMPRESSION}') "
                       f"PARTITIONED BY (delivery) LOCATION '{rejects}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name(REJECTS_TABLE)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def declared_columns(self) -> DataFrame:
        """One row per column of the landing tables as the catalog has them.

        Parquet tables take every column as nullable; what must not be null is
        part of the specification, which loads enforce.
        """
        rows = [(spec.name, c.name, c.dataType.simpleString(), c.name not in spec.required)
                for spec in LANDING_TABLES for c in self.table(spec.name).schema]
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                                "nullable boolean")

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, bound to the table's columns by name, as one file per bucket."""
        spec = SPECS[table]
        rows = rows.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])
        rows.repartition(self.buckets, spec.primary_key[0]).write.insertInto(self.name(table))

    def stage(self, table: str, rows: DataFrame) -> DataFrame:
        """Store rows meant for a landing table outside of it, bucketed alike, and return them.

        Such rows meet stored ones, and are appended, without being moved again.
        """
        staged = self.name(f"staged_{uuid.uuid4().hex}")
        (rows.write.bucketBy(self.buckets, SPECS[table].primary_key[0])
         .option("compression", COMPRESSION).option("path", fresh_dir(self.spark, "staged")).saveAsTable(staged))
        copy = self.spark.table(staged)
        # Only the name goes: the files lie outside the catalog's folder, and the frame knows them.
        self.spark.sql(f"DROP TABLE {staged}")
        return copy

    def replace_rejects(self, delivery: str, rejects: DataFrame) -> None:
        """Make ``rejects``, which may be empty, all that the rejects table holds of one delivery."""
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(REJECTS_TABLE)} PARTITION (delivery = '{delivery}') "
                           "SELECT table_name, reason, raw_json FROM {rejects}", rejects=rejects)


def materializer(spark: SparkSession, purpose: str):
    """Write a frame once to the shared work folder and read it back.

    This computes a frame with several consumers only once, gives later steps a
    plain file scan (stable row ids, no lineage to recompute after a lost
    executor), and freezes what was checked before anything is written.
    """
    ensure_checkpoint_dir(spark)
    root = fresh_dir(spark, purpose)

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return spark.read.parquet(path)
    return keep


def clashing_keys(new: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """The values of ``columns`` that the new rows repeat, among themselves or from the stored rows.

    Stored rows are looked up by the first column alone: landing tables lie by it, so they stay in place.
    """
    old = mentioned_rows(stored.select(*columns), columns[:1], new)
    rows = new.select(*columns, F.lit(True).alias("_new")).unionByName(old.withColumn("_new", F.lit(False)))
    return rows.dropna().groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new")).filter("_n > 1 AND _new").select(*columns)


def _without_parent(rows: DataFrame, column: str, parents: DataFrame, stored: DataFrame, key: str) -> int:
    """How many values of ``column`` are neither among the new parents nor stored."""
    open_ = rows.select(F.col(column).alias(key)).dropna().distinct().join(parents.select(key), key, "left_anti")
    return open_.join(mentioned_keys(stored, [key], open_), key, "left_anti").count()


def assert_landing_constraints(rows: dict[str, DataFrame], store: LandingStore) -> None:
    """Fail when the rows about to be appended would break a declared constraint.

    Not-null columns, checks, primary keys, unique columns and references are
    all tested on the very rows to be written, together with the stored ones.
    """
    problems = []
    for spec in LANDING_TABLES:
        df, stored = rows[spec.name], store.table(spec.name)
        checks = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null:{c}") for c in spec.required]
        checks += [F.count(F.when(~F.coalesce(F.expr(expr), F.lit(True)), 1)).alias(f"check:{name}")
                   for name, expr in spec.checks.items()]
        counts = df.agg(*checks).first().asDict()
        for columns in (list(spec.primary_key), *([c] for c in spec.unique)):
            counts[f"unique:{','.join(columns)}"] = clashing_keys(df, stored, columns).count()
        for column, (parent, key) in spec.foreign_keys.items():
            counts[f"reference:{column}"] = _without_parent(df, column, rows[parent], store.table(parent), key)
        problems += [f"{spec.name} {k}: {v}" for k, v in counts.items() if v]
    if problems:
        raise ConstraintViolation("; ".join(problems))


def delivery_name(delivered: list[DataFrame]) -> str:
    """A name that the same delivered rows, in ``_raw``, always get in any order."""
    parts = [rows.agg(F.coalesce(F.sum(F.xxhash64(tagging.RAW).cast("decimal(38,0)")), F.lit(0)).cast("string")).first()[0] for rows in delivered]
    return hashlib.sha256(",".join(parts).encode()).hexdigest()[:16]


@dataclass
class LoadResult:
    summary: DataFrame
    loaded: dict[str, DataFrame]
    rejects: DataFrame


def _deliveries_summary(spark, tagged: cleaning.TaggedSet, skip_mode: bool) -> DataFrame:
    parts = []
    for name, frame in tagged.items():
        aggs = [F.count(F.lit(1)).alias("input_rows"),
                F.count(F.when(tagging.is_clean(), 1)).alias("loaded_rows"),
                F.count(F.when(cleaning.is_rejected(), 1)).alias("rejected_rows")]
        if skip_mode:
            aggs.append(F.count(F.when(cleaning.is_skipped(), 1)).alias("skipped_rows"))
        parts.append(frame.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    cols = ["table_name"] + (["loaded_rows", "skipped_rows", "rejected_rows"] if skip_mode
                             else ["input_rows", "loaded_rows", "rejected_rows"])
    return out.select(*[F.col(c).cast("bigint").alias(c) if c != "table_name" else F.col(c) for c in cols])


def load_deliveries(store: LandingStore, raw_customers: DataFrame, raw_orders: DataFrame,
                    raw_order_items: DataFrame, stored_key_action: str = "reject",
                    publish: bool = True) -> LoadResult:
    """Clean three deliveries against the stored tables and append the clean rows.

    Steps: create landing tables if absent; tag customers, orders and lines
    parents first against a frozen copy of the stored rows; materialise each
    tagged table; verify the rows to append; write the rejects; append
    customers, then orders, then lines; publish the report views.
    ``stored_key_action="skip"`` makes the load re-runnable: rows whose key is
    already stored are skipped instead of rejected.
    """
    spark = store.spark
    store.create()
    copy = materializer(spark, "loads")

    def keep(df: DataFrame, name: str) -> DataFrame:
        # Judged rows come out of their checks lying by the key of their table, and known orders by theirs.
        table = "orders" if name == "order_keys" else name
        return store.stage(table, df) if table in SPECS else copy(df, name)

    stored = {spec.name: store.table(spec.name) for spec in LANDING_TABLES}
    # Each tagged table is materialised before anything is appended, so every
    # check sees the stored rows as they were when the load started.
    tagged = cleaning.tag_all(raw_customers, raw_orders, raw_order_items, stored["customers"], stored["orders"],
                              stored["order_items"], materialize=keep, stored_key_action=stored_key_action,
                              keep_tagged=[spec.name for spec in LANDING_TABLES])
    # With a multiple of the buckets as the number of parts, the rows of a part all go to one bucket.
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // store.buckets) * store.buckets
    with session_conf(spark, "spark.sql.shuffle.partitions", str(parts)):
        loaded = {name: cleaning.landing_rows(frame, SPECS[name]) for name, frame in tagged.items()}
    assert_landing_constraints(loaded, store)
    rejects = cleaning.reject_records(tagged)
    # A repeated load replaces the rejects of its first run.
    store.replace_rejects(delivery_name([tagged.delivered(spec.name) for spec in LANDING_TABLES]), rejects)
    for spec in LANDING_TABLES:
        store.append(spec.name, loaded[spec.name])
    if publish:
        publish_report_views(store)
    summary = copy(_deliveries_summary(spark, tagged, stored_key_action == "skip"), "summary")
    return LoadResult(summary, loaded, rejects)


# Report views -----------------------------------------------------------------------------

def report_view_sql(store: LandingStore) -> dict[str, str]:
    """Spark SQL for the five report views over the landing tables.

    Lines are summed before they meet their orders or customers, so only one row
    per order or SKU takes part in a join.
    """
    customers, orders, items = (store.name(t) for t in ("customers", "orders", "order_items"))

    def sku_sales(condition: str) -> str:
        return (f"SELECT sku, sum(quantity) AS units, sum(quantity * unit_price) AS amount FROM {items} "
                f"WHERE order_id IN (SELECT order_id FROM {orders} WHERE {condition}) GROUP BY sku")

    return {
        "sku_revenue": f"""
            SELECT sku, CAST(units AS BIGINT) AS total_units_sold, CAST(amount AS DECIMAL(38,2)) AS total_revenue
            FROM ({sku_sales("status <> 'cancelled'")})""",
        "top_10_customers_lifetime_spend": f"""
            WITH line_totals AS (
                SELECT order_id, sum(quantity * unit_price) AS amount FROM {items} GROUP BY order_id),
            buyers AS (
                SELECT customer_id, sum(amount) AS spend, count(*) AS orders
                FROM {orders} JOIN line_totals USING (order_id)
                WHERE status = 'placed' OR status = 'shipped' GROUP BY customer_id)
            SELECT customer_id, email, full_name, CAST(spend AS DECIMAL(14,2)) AS lifetime_spend,
                   CAST(orders AS INT) AS orders_count
            FROM buyers JOIN {customers} USING (customer_id)
            ORDER BY spend DESC, customer_id LIMIT 10""",
        "top_10_skus": f"""
            SELECT sku, CAST(units AS INT) AS units_sold, CAST(amount AS DECIMAL(14,2)) AS revenue
            FROM ({sku_sales("status = 'placed' OR status = 'shipped'")})
            ORDER BY amount DESC, units DESC, sku LIMIT 10""",
        "duplicate_customers_by_email": f"""
            WITH spelled AS (SELECT lower(email) AS email_lower, signup_date, customer_id FROM {customers}),
            shared AS (SELECT email_lower FROM spelled GROUP BY email_lower HAVING count(*) > 1)
            SELECT s.email_lower, CAST(count(*) AS INT) AS duplicate_count, min(signup_date) AS earliest_signup_date,
                   array_sort(collect_list(struct(signup_date, CAST(customer_id AS BIGINT) AS id))).id AS customer_ids
            FROM spelled s JOIN shared ON s.email_lower <=> shared.email_lower
            GROUP BY s.email_lower ORDER BY duplicate_count DESC, email_lower NULLS LAST""",
        "orders_missing_customers": f"""
            SELECT order_id, customer_id, order_ts, status, total_amount, currency FROM {orders} o
            WHERE NOT EXISTS (SELECT 1 FROM {customers} c WHERE c.customer_id = o.customer_id)
            ORDER BY order_ts NULLS LAST""",
    }


def publish_report_views(store: LandingStore) -> DataFrame:
    """Create or replace the report views; one row per view with its current row count.

    The views are stored definitions, not copies: reading one later reflects
    whatever the landing tables hold then.
    """
    store.create()
    for view, sql in report_view_sql(store).items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.report_name(view)} AS {sql}")
    parts = [store.spark.table(store.report_name(v)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(v).alias("view_name"), "row_count") for v in report_view_sql(store)]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Stored daily metrics ---------------------------------------------------------------------

def write_daily_metrics(store: LandingStore) -> None:
    """Build the stored daily metrics table from the landing tables, one partition per date."""
    metrics = reports.daily_metrics(store.table("orders"), store.table("order_items"))
    (metrics.write.mode("errorifexists").partitionBy("date")
     .option("path", store.path(store.reporting, METRICS_TABLE)).saveAsTable(store.report_name(METRICS_TABLE)))


def refresh_daily_metrics(store: LandingStore, new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """Recompute the stored daily metrics only for dates that new rows touch.

    A new order touches its own UTC date; a new line touches its order's date
    (the order may be new or stored). Only those date partitions are
    rewritten. Returns the dates whose row was added or changed, with their
    new values.
    """
    spark = store.spark
    keep = materializer(spark, "metrics")
    orders, items = store.table("orders"), store.table("order_items")
    # Orders and lines look their order up apart, as both lie in the same buckets as the stored orders.
    dates = [orders.join(new.select("order_id"), "order_id", "left_semi").select(utc_date("order_ts").alias("date")).distinct()
             for new in (new_orders, new_items)]
    touched_dates = keep(dates[0].unionByName(dates[1]).distinct(), "dates")
    on_dates = orders.join(touched_dates, utc_date(orders["order_ts"]) == touched_dates["date"], "left_semi")
    lines = items.join(on_dates.select("order_id"), "order_id", "left_semi")
    fresh = keep(reports.daily_metrics(on_dates, lines), "recomputed")
    current = spark.table(store.report_name(METRICS_TABLE))
    changed = keep(fresh.join(current.join(touched_dates, "date", "left_semi"),
                              ["date", "orders_count", "total_revenue", "average_order_value"], "left_anti"),
                   "changed")
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (fresh.select("orders_count", "total_revenue", "average_order_value", "date").write
         .mode("overwrite").insertInto(store.report_name(METRICS_TABLE)))
    return changed


# The whole batch job ---------------------------------------------------------------------

@dataclass
class PipelineResult:
    rows_read: DataFrame
    load: LoadResult


def run_pipeline(spark: SparkSession, manifest: dict[str, str], store: LandingStore | None = None,
                 stored_key_action: str = "reject", multi_line: bool = False, on_malformed: str = "fail") -> PipelineResult:
    """Read a manifest (``customers``, ``orders``, ``order_items`` to paths), count
    the rows read, clean and load them parents first, and publish the views.

    ``multi_line`` and ``on_malformed`` are those of
    :func:`dockyard.sources.files.ingest_manifest`.
    """
    from dockyard.sources import files
    from dockyard.sources.feed import ORDER_FIELDS
    tables = files.ingest_manifest(spark, manifest, {"orders": ORDER_FIELDS}, multi_line, on_malformed)
    store = store or LandingStore(spark)
    load = load_deliveries(store, tables["customers"], tables["orders"], tables["order_items"],
                           stored_key_action=stored_key_action)
    return PipelineResult(files.rows_read(tables), load)
