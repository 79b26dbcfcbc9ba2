"""Table pipelines: clean customers, orders and order lines with cascading rejection.

Each pipeline returns a *tagged* frame: the delivered row in ``_raw``, the typed
landing columns, and ``_reason``, the first rule the row failed (NULL when the
row is clean). Children are checked against the clean output of their parent
plus the stored parent rows, so a rejected customer rejects its orders and,
through them, their lines, unless a stored parent exists.

Rule order per table (first failure wins):

customers
    duplicate_email, invalid_email, bad_type:country_code, bad_type:is_active,
    not_null:customer_id, not_null:signup_date,
    duplicate_key:customer_id, duplicate_key:email
orders
    invalid_status, missing_customer, not_null:order_id, not_null:order_ts,
    duplicate_key:order_id
order_items
    nonpositive_quantity, missing_order, not_null:line_no, not_null:sku,
    not_null:unit_price, duplicate_key:order_id,line_no
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.functions import (ALLOWED_STATUSES, empty_to_null, is_valid_email, normalize_email,
                                normalize_status, parse_boolean, parse_decimal, parse_utc_date,
                                parse_utc_timestamp, parse_whole_int)
from dockyard.operators import tagging
from dockyard.operators.dedup import group_winners
from dockyard.operators.keys import distinct_keys, mentioned_keys, mentioned_rows
from dockyard.operators.tagging import PLACE, RAW, REASON, ROW_ID, tag
from dockyard.plans.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, SPECS, TableSpec

_KEEP = [ROW_ID, RAW, REASON]

# Tables whose clean rows decide about those of another one.
PARENTS = ("customers", "orders")

# Rows whose key is already stored are skipped, not rejected, when a load is
# re-runnable; their reason starts with this prefix.
SKIPPED = "skipped:stored_key"


def is_rejected():
    return F.col(REASON).isNotNull() & ~F.col(REASON).startswith("skipped:")


def is_skipped():
    return F.coalesce(F.col(REASON).startswith("skipped:"), F.lit(False))


def _tag_conflicts(t: DataFrame, reason: str, stored_key_action: str) -> DataFrame:
    """Tag rows whose key is repeated among rows still clean (``_dup``) or stored (``_in_store``), unless
    the latter are to be skipped: then :func:`_skip_stored` does it, after all other rules."""
    if stored_key_action not in ("reject", "skip"):
        raise ValueError("stored_key_action must be 'reject' or 'skip'")
    return tag(t, reason, F.col("_dup") if stored_key_action == "skip" else F.col("_dup") | F.col("_in_store"))


def _tag_keys(t: DataFrame, reason: str, stored_key_action: str) -> DataFrame:
    """Tag rows with their missing value ``_gap``, else with a repeated or stored key."""
    t = t.withColumn(REASON, F.coalesce(REASON, "_gap"))
    return _skip_stored(_tag_conflicts(t, reason, stored_key_action), stored_key_action)


def _skip_stored(t: DataFrame, stored_key_action: str) -> DataFrame:
    """Skip rows whose only fault is that their key is already stored."""
    return tag(t, SKIPPED, F.col("_in_store")) if stored_key_action == "skip" else t


def _raw(name: str):
    return F.col(f"{RAW}.{name}")


def landing_rows(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean rows of a tagged frame, typed and ordered as the landing table."""
    return tagging.clean_rows(tagged).select(
        *[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def _with_customer_columns(t: DataFrame) -> DataFrame:
    t = t.select(
        "*",
        _raw("customer_id").try_cast("bigint").alias("_customer_id"),
        normalize_email(_raw("email")).alias("email"),
        _raw("full_name").cast("string").alias("full_name"),
        parse_utc_date(_raw("signup_date")).alias("signup_date"),
        empty_to_null(_raw("country_code")).alias("country_code"),
        empty_to_null(_raw("is_active")).alias("_is_active_text"),
    ).withColumn("is_active", parse_boolean("_is_active_text"))
    return t.withColumn("customer_id", F.col("_customer_id").try_cast("int"))


def typed_customers(raw: DataFrame) -> DataFrame:
    """A customer delivery with its columns parsed, next to the delivered row."""
    return _with_customer_columns(tagging.start(raw).select(*_KEEP))


def _customer_place():
    """Where a customer lies: with others of its id, or anywhere when it has none."""
    return F.coalesce(F.col("customer_id"), F.hash(ROW_ID)).alias(PLACE)


def _customer_marks(t: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What other rows say about customers, by place: which row is the ``first`` of its email, which of these
    has an email ``owned`` by another stored customer, and which ids are ``stored`` (these name no row)."""
    order = [F.col("signup_date"), F.col("_customer_id"), F.col("full_name"),
             _raw("country_code"), _raw("is_active"), _raw("signup_date"), _raw("email")]
    first = group_winners(t, "email", order).select(F.col("_group").alias("email"), ROW_ID, F.col("_v1").try_cast("int").alias("customer_id"))
    marks = first.select(_customer_place(), ROW_ID, F.lit("first").alias("_mark"))
    if stored is None:
        return marks
    owners = stored.select("email", F.col("customer_id").alias("_owner"))
    owned = first.join(owners, "email").filter(F.col("_owner") != F.col("customer_id"))
    known = mentioned_rows(stored.select(F.col("customer_id").cast("int").alias("customer_id")), ["customer_id"], t)
    return (marks.unionByName(owned.select(_customer_place(), ROW_ID, F.lit("owned").alias("_mark")))
            .unionByName(known.select(F.col("customer_id").alias(PLACE), F.lit(None).cast("bigint").alias(ROW_ID), F.lit("stored").alias("_mark"))))


def judge_customers(t: DataFrame, stored: DataFrame | None = None, stored_key_action: str = "reject") -> DataFrame:
    """Apply the customer rules to :func:`typed_customers`, read from a stored copy
    so that a row's id is the same in every branch.

    Whole rows are moved once, as delivered, to lie with others of their id and with the marks that are about them.
    """
    n = t.select(*_KEEP, _customer_place()).unionByName(_customer_marks(t, stored), allowMissingColumns=True)
    n = _with_customer_columns(n.repartition(PLACE))

    def marked(mark: str, *by: str):
        return F.count_if(F.col("_mark") == mark).over(Window.partitionBy(*by)) > 0
    n = n.withColumns({"_first": marked("first", PLACE, ROW_ID), "_owned": marked("owned", PLACE, ROW_ID),
                       "_in_store": marked("stored", PLACE)}).filter(F.col("_mark").isNull())
    n = tag(n, "duplicate_email", F.col("email").isNotNull() & ~F.col("_first"))
    n = tag(n, "invalid_email", ~is_valid_email("email"))
    n = tag(n, "bad_type:country_code", F.length("country_code") != 2)
    n = tag(n, "bad_type:is_active", F.col("_is_active_text").isNotNull() & F.col("is_active").isNull())
    n = tag(n, "not_null:customer_id", F.col("customer_id").isNull())
    n = tag(n, "not_null:signup_date", F.col("signup_date").isNull())
    n = n.withColumn("_dup", F.count_if(tagging.is_clean()).over(Window.partitionBy(PLACE)) > 1)
    n = _tag_conflicts(n, "duplicate_key:customer_id", stored_key_action)
    n = tag(n, "duplicate_key:email", F.col("_owned"))
    return _skip_stored(n, stored_key_action).select(*_KEEP, *CUSTOMERS.column_names)


def tag_customers(raw: DataFrame, stored: DataFrame | None = None, stored_key_action: str = "reject",
                  materialize=None) -> DataFrame:
    """Tag a customer delivery. ``stored`` is the landed customers table, if any.

    ``materialize`` (see :func:`tag_all`) stores the typed delivery once.
    """
    keep = materialize or work_copies(raw.sparkSession)
    return judge_customers(keep(typed_customers(raw), "customers_typed"), stored, stored_key_action)


def _place(other: str):
    """Where a delivered row lies: with its order, or by ``other`` when it names none, so that such rows are spread."""
    return F.coalesce(F.col("order_id").try_cast("bigint"), F.xxhash64(F.col(other).cast("string")))


def orders_by_place(raw: DataFrame) -> DataFrame:
    """Delivered orders, those of an id together."""
    return raw.repartition(_place("customer_id"))


def order_items_by_place(raw: DataFrame) -> DataFrame:
    """Delivered order lines, those of an order together."""
    return raw.repartition(_place("sku"))


def typed_orders(raw: DataFrame) -> DataFrame:
    """An order delivery with its columns parsed, next to the delivered row."""
    return tagging.start(raw.withColumn(PLACE, _place("customer_id"))).select(
        *_KEEP, PLACE,
        _raw("order_id").try_cast("bigint").alias("order_id"),
        _raw("customer_id").try_cast("bigint").alias("_customer_id"),
        parse_utc_timestamp(_raw("order_ts")).alias("order_ts"),
        normalize_status(_raw("status")).alias("status"),
        parse_decimal(_raw("total_amount")).alias("total_amount"),
        _raw("currency").cast("string").alias("currency"),
    )


def _order_faults(orders: DataFrame, customer_keys: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Per place ``_key`` of orders (see :func:`_place`), their unknown customers (``_strangers``)
    and whether the order is stored (``_in_store``). Places without either have no row."""
    known = customer_keys.select(F.col("customer_id").cast("bigint").alias("_ck"))
    faults = (orders.filter(F.col("_customer_id").isNotNull()).join(known, F.col("_customer_id") == F.col("_ck"), "left_anti")
              .select(F.col(PLACE).alias("_key"), F.col("_customer_id").alias("_stranger"), F.lit(False).alias("_old")))
    if stored is not None:
        faults = faults.unionByName(mentioned_rows(stored.select("order_id"), ["order_id"], orders).select(
            F.col("order_id").cast("bigint").alias("_key"), F.lit(None).cast("bigint").alias("_stranger"), F.lit(True).alias("_old")))
    return faults.groupBy("_key").agg(F.collect_set("_stranger").alias("_strangers"), F.max("_old").alias("_in_store"))


def _own_order_faults(t: DataFrame) -> DataFrame:
    n = tag(t, "invalid_status", ~F.coalesce(F.col("status").isin(*ALLOWED_STATUSES), F.lit(False)))
    return n.withColumn("_gap", tagging.first_failure({f"not_null:{c}": F.col(c).isNull() for c in ("order_id", "order_ts")}))


def judge_orders(t: DataFrame, customer_keys: DataFrame, stored: DataFrame | None = None,
                 stored_key_action: str = "reject", placed: DataFrame | None = None) -> DataFrame:
    """Apply the order rules to :func:`typed_orders`. Whole rows are moved once, to lie with others of their id.

    ``placed`` is the same delivery made from :func:`orders_by_place`. It moves less when delivered
    values are kept, as the typed ones are made from these afterwards.
    """
    n = _own_order_faults(t).repartition(PLACE) if placed is None else _own_order_faults(placed)
    faults = _order_faults(t.select(PLACE, "order_id", "_customer_id"), customer_keys, stored)
    n = n.join(faults, F.col(PLACE) == F.col("_key"), "left")
    n = tag(n, "missing_customer", F.col("_customer_id").isNull() | F.array_contains("_strangers", F.col("_customer_id")))
    n = n.withColumn("_dup", F.count_if(tagging.is_clean() & F.col("_gap").isNull()).over(Window.partitionBy(PLACE)) > 1)
    n = _tag_keys(n, "duplicate_key:order_id", stored_key_action).withColumn("customer_id", F.col("_customer_id").try_cast("int"))
    return n.select(*_KEEP, *ORDERS.column_names)


def tag_orders(raw: DataFrame, customer_keys: DataFrame, stored: DataFrame | None = None,
               stored_key_action: str = "reject") -> DataFrame:
    """Tag an order delivery against ``customer_keys`` (distinct ``customer_id``)."""
    return judge_orders(typed_orders(raw), customer_keys, stored, stored_key_action)


def typed_order_items(raw: DataFrame) -> DataFrame:
    """An order-line delivery with its columns parsed, next to the delivered row."""
    return tagging.start(raw.withColumn(PLACE, _place("sku"))).select(
        *_KEEP, PLACE,
        _raw("order_id").try_cast("bigint").alias("order_id"),
        _raw("line_no").try_cast("int").alias("line_no"),
        _raw("sku").cast("string").alias("sku"),
        parse_whole_int(_raw("quantity")).alias("quantity"),
        F.abs(parse_decimal(_raw("unit_price"))).alias("unit_price"),
        _raw("category").cast("string").alias("category"),
    )


def _orders_of_lines(order_keys: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Per known order ``_key``, the line numbers stored for it (``_taken``)."""
    orders = order_keys.select(F.col("order_id").cast("bigint").alias("_key"), F.lit(None).cast("int").alias("_line"))
    if stored is not None:
        orders = orders.unionByName(mentioned_rows(stored.select("order_id", "line_no"), ["order_id"], order_keys).select(
            F.col("order_id").cast("bigint").alias("_key"), F.col("line_no").cast("int").alias("_line")))
    return orders.groupBy("_key").agg(F.collect_set("_line").alias("_taken"))


def _own_line_faults(t: DataFrame) -> DataFrame:
    n = tag(t, "nonpositive_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0))
    return n.withColumn("_gap", tagging.first_failure({f"not_null:{c}": F.col(c).isNull() for c in ("line_no", "sku", "unit_price")}))


def judge_order_items(t: DataFrame, order_keys: DataFrame, stored: DataFrame | None = None,
                      stored_key_action: str = "reject", placed: DataFrame | None = None) -> DataFrame:
    """Apply the order-line rules to :func:`typed_order_items`. Whole rows are moved once, to lie with their order.

    ``placed`` is the same delivery made from :func:`order_items_by_place` (see :func:`judge_orders`).
    """
    n = _own_line_faults(t).repartition(PLACE) if placed is None else _own_line_faults(placed)
    # An order is known for all of its lines or for none, so repeats can be counted before that is looked at.
    whole = tagging.is_clean() & F.col("_gap").isNull() & F.col("order_id").isNotNull()
    n = n.withColumn("_dup", F.count_if(whole).over(Window.partitionBy(PLACE, "line_no")) > 1)
    n = n.join(_orders_of_lines(order_keys, stored), F.col(PLACE) == F.col("_key"), "left")
    n = tag(n, "missing_order", F.col("order_id").isNull() | F.col("_key").isNull())
    n = n.withColumn("_in_store", F.array_contains("_taken", F.col("line_no")))
    return _tag_keys(n, "duplicate_key:order_id,line_no", stored_key_action).select(*_KEEP, *ORDER_ITEMS.column_names)


def tag_order_items(raw: DataFrame, order_keys: DataFrame, stored: DataFrame | None = None,
                    stored_key_action: str = "reject") -> DataFrame:
    """Tag an order-line delivery against ``order_keys`` (distinct ``order_id``)."""
    return judge_order_items(typed_order_items(raw), order_keys, stored, stored_key_action)


def clean_generic(df: DataFrame) -> DataFrame:
    """A table without special rules: normalise ``email`` and parse ``created_at``
    and ``updated_at`` to UTC instants where those columns exist. Rejects nothing."""
    out = df
    if "email" in df.columns:
        out = out.withColumn("email", normalize_email("email"))
    for c in ("created_at", "updated_at"):
        if c in df.columns:
            out = out.withColumn(c, parse_utc_timestamp(c))
    return out


class TaggedSet:
    """Tagged frames of one delivery set, parents first.

    Each table is built on first use, so a job that needs only the orders
    never parses the order lines. A builder returns the typed delivery and the
    tagged frame made from it.
    """

    def __init__(self, **builders):
        self._builders = builders
        self._built: dict[str, tuple[DataFrame, DataFrame]] = {}

    def _get(self, name: str) -> tuple[DataFrame, DataFrame]:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")[1]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")[1]

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items")[1]

    def items(self):
        return [(name, self._get(name)[1]) for name in ("customers", "orders", "order_items")]

    def delivered(self, name: str) -> DataFrame:
        """The rows of a table as delivered, in ``_raw``, with their row ids."""
        return self._get(name)[0].select(ROW_ID, RAW)

    def rejected(self, name: str) -> DataFrame:
        """Rejected rows as delivered, with their reason."""
        tagged = self._get(name)[1]
        failed = tagged.filter(is_rejected())
        if RAW in tagged.columns:
            return failed.select(RAW, REASON)
        return self.delivered(name).join(failed.select(ROW_ID, REASON), ROW_ID).drop(ROW_ID)


def parent_keys(tagged: DataFrame, stored: DataFrame | None, key: str, children: DataFrame | None = None) -> DataFrame:
    """Distinct keys of a parent: its clean rows plus the stored rows.

    With ``children``, only stored keys that these rows mention in ``key`` count.
    """
    frames = [tagging.clean_rows(tagged).select(F.col(key).cast("bigint").alias(key))]
    if stored is not None:
        stored = stored if children is None else mentioned_keys(stored, [key], children)
        frames.append(stored.select(F.col(key).cast("bigint").alias(key)))
    return distinct_keys(frames, [key])


def tag_all(raw_customers: DataFrame, raw_orders: DataFrame, raw_order_items: DataFrame,
            stored_customers: DataFrame | None = None, stored_orders: DataFrame | None = None,
            stored_order_items: DataFrame | None = None, materialize=None,
            stored_key_action: str = "reject", keep_tagged: Collection[str] = (), keep_rejects: bool = True) -> TaggedSet:
    """Tag a whole delivery set parents first, cascading rejections to children.

    ``materialize(df, name)`` stores a frame once and returns a scan of the
    copy; by default copies go to the shared work folder. It is applied to the
    typed customers (they meet other rows by row id, which becomes stable) and to each
    parent's key set (a child reads a small key table instead of recomputing
    the parent). Orders and lines are read from the delivery itself: once whole, else
    only their keys. The decisions and landing columns of the tables named in
    ``keep_tagged`` are stored too: all of them for a load, which needs them before it
    writes; the parents for a job that also reports on these. With ``keep_rejects``
    the delivered values of rejected rows lie beside them.
    """
    keep = materialize or work_copies(raw_customers.sparkSession)
    tagged: TaggedSet

    def judged(name: str, typed: DataFrame, judge, *known, placed=None):
        if name not in keep_tagged:
            return typed, judge(typed, *known, stored_key_action)
        out = judge(typed, *known, stored_key_action, **({"placed": placed()} if placed and keep_rejects else {}))
        if not keep_rejects:
            out = out.drop(RAW)
        if RAW in out.columns:
            # Text that lands as delivered is taken from there, so it is moved once.
            same = {c: _raw(c).cast("string") for c in ("sku", "category", "currency") if c in out.columns}
            out = out.withColumns({**same, RAW: F.when(is_rejected(), F.col(RAW))}).drop(ROW_ID)
        return typed, keep(out, name)

    def customers():
        typed = keep(typed_customers(raw_customers), "customers_typed")
        return judged("customers", typed, judge_customers, stored_customers)

    def orders():
        typed = typed_orders(raw_orders)
        buyers = typed.select(F.col("_customer_id").alias("customer_id"))
        keys = keep(parent_keys(tagged.customers, stored_customers, "customer_id", buyers), "customer_keys")
        return judged("orders", typed, judge_orders, keys, stored_orders, placed=lambda: typed_orders(orders_by_place(raw_orders)))

    def order_items():
        typed = typed_order_items(raw_order_items)
        keys = keep(parent_keys(tagged.orders, stored_orders, "order_id", typed), "order_keys")
        return judged("order_items", typed, judge_order_items, keys, stored_order_items,
                      placed=lambda: typed_order_items(order_items_by_place(raw_order_items)))

    tagged = TaggedSet(customers=customers, orders=orders, order_items=order_items)
    return tagged


# Jobs over a folder of tables -------------------------------------------------------------

def _read(spark, tables_dir, name):
    from dockyard.sources.tables import read_table
    return read_table(spark, tables_dir, name)


def work_copies(spark):
    """A materialiser writing under a fresh folder of the shared work folder."""
    from dockyard.plans.landing import materializer
    return materializer(spark, "cleaning")


def tag_delivery_set(spark, tables_dir: str, materialize=None, keep_tagged: Collection[str] = (), keep_rejects: bool = True) -> TaggedSet:
    """Tag the three raw deliveries of a folder against its landed tables (see :func:`tag_all`)."""
    materialize = materialize or work_copies(spark)
    return tag_all(_read(spark, tables_dir, "raw_customers"), _read(spark, tables_dir, "raw_orders"),
                   _read(spark, tables_dir, "raw_order_items"), _read(spark, tables_dir, "landed_customers"),
                   _read(spark, tables_dir, "landed_orders"), _read(spark, tables_dir, "landed_order_items"),
                   materialize=materialize, keep_tagged=keep_tagged, keep_rejects=keep_rejects)


def clean_customers_job(spark, tables_dir: str) -> DataFrame:
    tagged = tag_customers(_read(spark, tables_dir, "raw_customers"), _read(spark, tables_dir, "landed_customers"),
                           materialize=work_copies(spark))
    return landing_rows(tagged, CUSTOMERS)


def clean_orders_job(spark, tables_dir: str) -> DataFrame:
    return landing_rows(tag_delivery_set(spark, tables_dir).orders, ORDERS)


def clean_order_items_job(spark, tables_dir: str) -> DataFrame:
    return landing_rows(tag_delivery_set(spark, tables_dir).order_items, ORDER_ITEMS)


def clean_generic_table_job(spark, tables_dir: str) -> DataFrame:
    return clean_generic(_read(spark, tables_dir, "marketing_contacts"))


def union_rejects_job(spark, tables_dir: str) -> DataFrame:
    """Rejected order lines as delivered, each once, with its first failing rule."""
    return tagging.rejects_with_raw(tag_delivery_set(spark, tables_dir).rejected("order_items"))


def clean_all_tables(tables: dict[str, DataFrame], roles: dict[str, str],
                     stored: dict[str, DataFrame] | None = None, materialize=None) -> DataFrame:
    """Clean a delivery set and count clean and rejected rows per input table.

    ``roles`` maps an input table name to ``customers``, ``orders``,
    ``order_items`` or ``generic``; the order of ``tables`` does not matter,
    parents are always cleaned before their children.
    """
    stored = stored or {}
    by_role = {role: name for name, role in roles.items() if role != "generic"}
    tagged = tag_all(tables[by_role["customers"]], tables[by_role["orders"]], tables[by_role["order_items"]],
                     stored.get("customers"), stored.get("orders"), stored.get("order_items"), materialize)
    frames = {"customers": tagged.customers, "orders": tagged.orders, "order_items": tagged.order_items}
    parts = []
    for name in sorted(tables):
        role = roles[name]
        if role == "generic":
            counted = clean_generic(tables[name]).agg(F.count(F.lit(1)).alias("clean_rows"),
                                                       F.lit(0).cast("bigint").alias("rejected_rows"))
        else:
            counted = frames[role].agg(F.count(F.when(tagging.is_clean(), 1)).alias("clean_rows"),
                                       F.count(F.when(~tagging.is_clean(), 1)).alias("rejected_rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"),
                                    F.col("clean_rows").cast("bigint").alias("clean_rows"),
                                    F.col("rejected_rows").cast("bigint").alias("rejected_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_all_tables_job(spark, tables_dir: str) -> DataFrame:
    roles = {"raw_customers": "customers", "raw_orders": "orders", "raw_order_items": "order_items",
             "marketing_contacts": "generic"}
    tables = {name: _read(spark, tables_dir, name) for name in roles}
    stored = {k: _read(spark, tables_dir, f"landed_{k}") for k in ("customers", "orders", "order_items")}
    return clean_all_tables(tables, roles, stored, work_copies(spark))


def reject_records(tagged: TaggedSet) -> DataFrame:
    """Every rejected delivery row of a set: table, first failing reason, raw row as JSON."""
    parts = [tagging.reject_records(tagged.rejected(name), name) for name in ("customers", "orders", "order_items")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_rejects(spark, tagged: TaggedSet, path: str) -> DataFrame:
    """Write the rejects of a delivery set to a Parquet table at ``path`` and return it."""
    reject_records(tagged).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per table and reason (reasons that never occur have no row)."""
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def store_rejects_job(spark, tables_dir: str) -> DataFrame:
    from dockyard.session import fresh_dir
    import os
    return store_rejects(spark, tag_delivery_set(spark, tables_dir, keep_tagged=PARENTS), os.path.join(fresh_dir(spark, "rejects"), "rejects"))


def reject_summary_job(spark, tables_dir: str) -> DataFrame:
    copy = work_copies(spark)

    def keep(df: DataFrame, name: str) -> DataFrame:
        # Of a judged table only the keys and reasons are looked at.
        return copy(df.select(SPECS[name].primary_key[0], REASON) if name in SPECS else df, name)
    tagged = tag_delivery_set(spark, tables_dir, keep, keep_tagged=PARENTS, keep_rejects=False)
    parts = [frame.filter(is_rejected()).select(F.lit(name).alias("table_name"), F.col(REASON).alias("reason"))
             for name, frame in tagged.items()]
    return reject_summary(reduce(DataFrame.unionByName, parts))


def tag_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Tag rows with a NULL key column as ``not_null:<first such column>``."""
    t = tagging.start(df)
    for k in keys:
        t = tag(t, f"not_null:{k}", F.col(k).isNull())
    return t


def reject_missing_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]], rejects_path: str | None = None
                        ) -> DataFrame:
    """Per table, rows kept and rows moved to the rejects for a NULL key.

    When ``rejects_path`` is given the rejected rows are written there with
    their reason and raw values.
    """
    tagged = {name: tag_missing_keys(df, keys[name]) for name, df in tables.items()}
    if rejects_path:
        parts = [tagging.reject_records(t, name) for name, t in tagged.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("errorifexists").parquet(rejects_path)
    counts = [t.agg(F.count(F.when(tagging.is_clean(), 1)).cast("bigint").alias("clean_rows"),
                    F.count(F.when(~tagging.is_clean(), 1)).cast("bigint").alias("rejected_rows"))
              .select(F.lit(name).alias("table_name"), "clean_rows", "rejected_rows") for name, t in tagged.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def reject_missing_keys_job(spark, tables_dir: str) -> DataFrame:
    from dockyard.session import fresh_dir
    import os
    tables = {"customers": _read(spark, tables_dir, "raw_customers"), "orders": _read(spark, tables_dir, "raw_orders"),
              "order_items": _read(spark, tables_dir, "raw_order_items")}
    keys = {"customers": ["customer_id"], "orders": ["order_id"], "order_items": ["order_id", "line_no"]}
    return reject_missing_keys(tables, keys, os.path.join(fresh_dir(spark, "missing_keys"), "rejects"))
