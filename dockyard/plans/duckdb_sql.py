"""Independent DuckDB statements stating what the batch jobs return.

Each constant is one SELECT over views named like the input tables
(``raw_customers``, ``landed_orders``, ...). They are written directly in SQL,
with window functions and subqueries where that is simplest, and serve as a
second implementation that the tests compare the Spark jobs with. Timestamps
come out as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from dockyard.functions.numbers import NUMBER_PATTERN
from dockyard.functions.text import EMAIL_PATTERN, WHITESPACE_CLASS
from dockyard.functions.timeparse import TIMESTAMP_PATTERN

_WHOLE = r"^([+-]?[0-9]+)(\.0+)?$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _email(x: str) -> str:
    return f"lower({_strip(x)})"


def _valid_email(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{EMAIL_PATTERN}'), false)"


def _ts(x: str) -> str:
    s = _strip(x)
    p = TIMESTAMP_PATTERN
    canonical = (f"replace(regexp_extract({s}, '{p}', 1), '/', '-') || 'T' || "
                 f"coalesce(nullif(regexp_extract({s}, '{p}', 2), ''), '00:00:00') || "
                 f"regexp_extract({s}, '{p}', 3) || "
                 f"coalesce(nullif(regexp_extract({s}, '{p}', 4), ''), 'Z')")
    return f"(CASE WHEN regexp_matches({s}, '{p}') THEN timezone('UTC', TRY_CAST({canonical} AS TIMESTAMPTZ)) END)"


def _date(x: str) -> str:
    return f"CAST({_ts(x)} AS DATE)"


def _dec(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DECIMAL(12,2)) END)"


def _int(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{_WHOLE}') THEN TRY_CAST(regexp_extract({s}, '{_WHOLE}', 1) AS INTEGER) END)"


def _status(x: str) -> str:
    s = f"lower({_strip(x)})"
    return f"(CASE {s} WHEN 'complete' THEN 'placed' WHEN 'processing' THEN 'shipped' ELSE {s} END)"


def _bool(x: str) -> str:
    return (f"(CASE WHEN lower({x}) IN ('true','t','yes','y','on','1') THEN true "
            f"WHEN lower({x}) IN ('false','f','no','n','off','0') THEN false END)")


_ALLOWED = "('placed', 'shipped', 'cancelled', 'refunded')"
_UTC_DATE = "CAST(timezone('UTC', order_ts) AS DATE)"

# Field-level steps ----------------------------------------------------------------------

NORMALIZED_EMAILS_SQL = f"SELECT customer_id, email AS email_raw, {_email('email')} AS email FROM raw_customers"

ORDER_TIMES_IN_UTC_SQL = f"SELECT order_id, order_ts AS order_ts_raw, {_ts('order_ts')} AS order_ts FROM raw_orders"

NUMERIC_ORDER_LINES_SQL = (f"SELECT order_id, line_no, {_int('quantity')} AS quantity, "
                           f"{_dec('unit_price')} AS unit_price FROM raw_order_items")

SIGNUP_DATES_SQL = (f"SELECT customer_id, signup_date AS signup_date_raw, {_date('signup_date')} AS signup_date "
                    f"FROM raw_customers")

MAPPED_STATUSES_SQL = f"SELECT order_id, status AS status_raw, {_status('status')} AS status FROM raw_orders"

DEFAULTED_STATUSES_SQL = (f"SELECT order_id, status AS status_raw, CASE WHEN {_status('status')} IN {_ALLOWED} "
                          f"THEN {_status('status')} ELSE 'invalid' END AS status FROM raw_orders")

REPAIRED_PRICES_SQL = (f"SELECT order_id, line_no, unit_price AS unit_price_raw, abs({_dec('unit_price')}) "
                       f"AS unit_price FROM raw_order_items")

EMAIL_VALIDITY_SQL = (f"SELECT customer_id, {_email('email')} AS email, {_valid_email(_email('email'))} AS is_valid "
                      f"FROM raw_customers")

STATUS_VALIDITY_SQL = f"""
SELECT order_id, CASE WHEN coalesce({_status('status')} IN {_ALLOWED}, false) THEN {_status('status')}
                      ELSE status END AS status,
       coalesce({_status('status')} IN {_ALLOWED}, false) AS is_valid
FROM raw_orders"""

QUANTITY_VALIDITY_SQL = (f"SELECT order_id, line_no, {_int('quantity')} AS quantity, "
                         f"coalesce({_int('quantity')} > 0, false) AS is_valid FROM raw_order_items")

CONFORMED_CUSTOMERS_SQL = f"""
WITH g AS (
  SELECT customer_id AS id_raw, nullif(email, '') AS email, nullif(full_name, '') AS full_name,
         nullif(signup_date, '') AS sd_raw, nullif(country_code, '') AS cc_raw, nullif(is_active, '') AS ia_raw
  FROM raw_customers),
t AS (
  SELECT *, TRY_CAST(id_raw AS INTEGER) AS customer_id, {_date('sd_raw')} AS signup_date,
         CASE WHEN length(cc_raw) <= 2 THEN rpad(cc_raw, 2, ' ') END AS country_code,
         {_bool('ia_raw')} AS is_active
  FROM g)
SELECT customer_id, email, full_name, signup_date, country_code, is_active,
       list_filter([CASE WHEN id_raw IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN sd_raw IS NOT NULL AND signup_date IS NULL THEN 'signup_date' END,
                    CASE WHEN cc_raw IS NOT NULL AND country_code IS NULL THEN 'country_code' END,
                    CASE WHEN ia_raw IS NOT NULL AND is_active IS NULL THEN 'is_active' END],
                   lambda x: x IS NOT NULL)::VARCHAR[] AS bad_columns
FROM t"""

ORDERS_WITH_CUSTOMER_FLAG_SQL = """
SELECT order_id, customer_id,
       coalesce(customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL), false)
         AS has_parent
FROM raw_orders"""

ITEMS_WITH_ORDER_FLAG_SQL = """
SELECT order_id, line_no,
       coalesce(order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL), false) AS has_parent
FROM raw_order_items"""

CLEANED_CONTACTS_SQL = (f"SELECT contact_id, {_email('email')} AS email, {_ts('created_at')} AS created_at, "
                        f"{_ts('updated_at')} AS updated_at, source, consent FROM marketing_contacts")

# Table pipelines --------------------------------------------------------------------------

_TAGGED_CUSTOMERS = f"""
cust_typed AS (
  SELECT *, {_email('email')} AS e, TRY_CAST(customer_id AS BIGINT) AS cid, {_date('signup_date')} AS sd,
         nullif(country_code, '') AS cc, nullif(is_active, '') AS ia_text, {_bool("nullif(is_active, '')")} AS ia
  FROM raw_customers),
cust_r1 AS (
  SELECT *, CASE WHEN e IS NOT NULL AND row_number() OVER (PARTITION BY e ORDER BY sd NULLS LAST, cid NULLS LAST,
              full_name NULLS LAST, country_code NULLS LAST, is_active NULLS LAST, signup_date NULLS LAST,
              email NULLS LAST) > 1 THEN 'duplicate_email'
         WHEN NOT {_valid_email('e')} THEN 'invalid_email'
         WHEN cc IS NOT NULL AND length(cc) <> 2 THEN 'bad_type:country_code'
         WHEN ia_text IS NOT NULL AND ia IS NULL THEN 'bad_type:is_active'
         WHEN cid IS NULL THEN 'not_null:customer_id'
         WHEN sd IS NULL THEN 'not_null:signup_date' END AS r1
  FROM cust_typed),
cust_r2 AS (
  SELECT *, coalesce(r1, CASE WHEN cid IN (SELECT customer_id FROM landed_customers)
                               OR count(*) FILTER (WHERE r1 IS NULL) OVER (PARTITION BY cid) > 1
                              THEN 'duplicate_key:customer_id'
                              WHEN e IN (SELECT email FROM landed_customers WHERE email IS NOT NULL)
                              THEN 'duplicate_key:email' END) AS reason
  FROM cust_r1),
clean_cust AS (
  SELECT CAST(cid AS INTEGER) AS customer_id, e AS email, full_name, sd AS signup_date, cc AS country_code,
         ia AS is_active
  FROM cust_r2 WHERE reason IS NULL)"""

_TAGGED_ORDERS = f"""
cust_parents AS (
  SELECT CAST(customer_id AS BIGINT) AS k FROM clean_cust
  UNION SELECT CAST(customer_id AS BIGINT) FROM landed_customers),
ord_typed AS (
  SELECT *, {_status('status')} AS st, {_ts('order_ts')} AS ts, {_dec('total_amount')} AS amt FROM raw_orders),
ord_r1 AS (
  SELECT *, CASE WHEN st IS NULL OR st NOT IN {_ALLOWED} THEN 'invalid_status'
                 WHEN customer_id IS NULL OR customer_id NOT IN (SELECT k FROM cust_parents) THEN 'missing_customer'
                 WHEN order_id IS NULL THEN 'not_null:order_id'
                 WHEN ts IS NULL THEN 'not_null:order_ts' END AS r1
  FROM ord_typed),
ord_r2 AS (
  SELECT *, coalesce(r1, CASE WHEN order_id IN (SELECT order_id FROM landed_orders)
                               OR count(*) FILTER (WHERE r1 IS NULL) OVER (PARTITION BY order_id) > 1
                              THEN 'duplicate_key:order_id' END) AS reason
  FROM ord_r1),
clean_ord AS (
  SELECT order_id, CAST(customer_id AS INTEGER) AS customer_id, ts AS order_ts, st AS status,
         amt AS total_amount, currency
  FROM ord_r2 WHERE reason IS NULL)"""

_TAGGED_ITEMS = f"""
ord_parents AS (SELECT order_id AS k FROM clean_ord UNION SELECT order_id FROM landed_orders),
item_typed AS (
  SELECT *, {_int('quantity')} AS q, abs({_dec('unit_price')}) AS p FROM raw_order_items),
item_r1 AS (
  SELECT *, CASE WHEN q IS NULL OR q <= 0 THEN 'nonpositive_quantity'
                 WHEN order_id IS NULL OR order_id NOT IN (SELECT k FROM ord_parents) THEN 'missing_order'
                 WHEN line_no IS NULL THEN 'not_null:line_no'
                 WHEN sku IS NULL THEN 'not_null:sku'
                 WHEN p IS NULL THEN 'not_null:unit_price' END AS r1
  FROM item_typed),
item_r2 AS (
  SELECT *, coalesce(r1, CASE WHEN (order_id, line_no) IN (SELECT (order_id, line_no) FROM landed_order_items)
                               OR count(*) FILTER (WHERE r1 IS NULL) OVER (PARTITION BY order_id, line_no) > 1
                              THEN 'duplicate_key:order_id,line_no' END) AS reason
  FROM item_r1),
clean_item AS (
  SELECT order_id, line_no, sku, q AS quantity, p AS unit_price, category FROM item_r2 WHERE reason IS NULL)"""

CLEAN_CUSTOMERS_SQL = f"WITH {_TAGGED_CUSTOMERS} SELECT * FROM clean_cust"

CLEAN_ORDERS_SQL = f"WITH {_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS} SELECT * FROM clean_ord"

CLEAN_ORDER_ITEMS_SQL = f"WITH {_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS}, {_TAGGED_ITEMS} SELECT * FROM clean_item"

ORDER_LINE_REJECTS_SQL = (f"WITH {_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS}, {_TAGGED_ITEMS} "
                          f"SELECT order_id, line_no, sku, quantity, unit_price, category, reason "
                          f"FROM item_r2 WHERE reason IS NOT NULL")

REJECT_COUNTS_BY_REASON_SQL = f"""
WITH {_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS}, {_TAGGED_ITEMS}
SELECT 'customers' AS table_name, reason, count(*) AS row_count FROM cust_r2 WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'orders', reason, count(*) FROM ord_r2 WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'order_items', reason, count(*) FROM item_r2 WHERE reason IS NOT NULL GROUP BY reason"""

CLEAN_AND_REJECTED_COUNTS_SQL = f"""
WITH {_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS}, {_TAGGED_ITEMS}
SELECT 'raw_customers' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows FROM cust_r2
UNION ALL SELECT 'raw_orders', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
          FROM ord_r2
UNION ALL SELECT 'raw_order_items', count(*) FILTER (WHERE reason IS NULL),
          count(*) FILTER (WHERE reason IS NOT NULL) FROM item_r2
UNION ALL SELECT 'marketing_contacts', count(*), 0 FROM marketing_contacts"""

MISSING_KEY_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NOT NULL) AS clean_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS rejected_rows FROM raw_customers
UNION ALL SELECT 'orders', count(*) FILTER (WHERE order_id IS NOT NULL), count(*) FILTER (WHERE order_id IS NULL)
          FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL),
          count(*) FILTER (WHERE order_id IS NULL OR line_no IS NULL) FROM raw_order_items"""

EARLIEST_CUSTOMER_PER_EMAIL_SQL = f"""
WITH t AS (
  SELECT {_email('email')} AS email, customer_id, {_date('signup_date')} AS signup_date, full_name,
         country_code, is_active, signup_date AS sd_text FROM raw_customers),
r AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY signup_date NULLS LAST, customer_id NULLS LAST,
            full_name NULLS LAST, country_code NULLS LAST, is_active NULLS LAST, sd_text NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY email) AS group_rows
  FROM t WHERE email IS NOT NULL)
SELECT email, customer_id, signup_date, full_name, group_rows FROM r WHERE rn = 1"""

# Reports ----------------------------------------------------------------------------------

SKU_REVENUE_SQL = """
WITH lines AS (
  SELECT sku, quantity AS units, quantity * unit_price AS amount FROM landed_order_items
  WHERE order_id NOT IN (SELECT order_id FROM landed_orders WHERE status = 'cancelled'))
SELECT sku, CAST(sum(units) AS BIGINT) AS total_units_sold, CAST(sum(amount) AS DECIMAL(38,2)) AS total_revenue
FROM lines GROUP BY sku"""

TOP_10_SKUS_SQL = """
WITH ranked AS (
  SELECT sku, sum(quantity) AS units, sum(quantity * unit_price) AS amount,
         row_number() OVER (ORDER BY sum(quantity * unit_price) DESC, sum(quantity) DESC, sku) AS place
  FROM landed_order_items SEMI JOIN (FROM landed_orders WHERE status = 'placed' OR status = 'shipped') USING (order_id)
  GROUP BY sku)
SELECT sku, CAST(units AS INTEGER) AS units_sold, CAST(amount AS DECIMAL(14,2)) AS revenue
FROM ranked WHERE place <= 10 ORDER BY place"""

# Orders that count as sales, each with the ``amount`` of its lines.
_SOLD_ORDERS = """
sold AS (
  SELECT * FROM (FROM landed_orders WHERE status = 'placed' OR status = 'shipped')
  JOIN (SELECT order_id, sum(quantity * unit_price) AS amount FROM landed_order_items GROUP BY order_id) USING (order_id))"""

CUSTOMER_LIFETIME_SPEND_SQL = """
WITH line_totals AS (
  SELECT order_id, sum(quantity * unit_price) AS amount FROM landed_order_items GROUP BY order_id),
buyers AS (
  SELECT customer_id, sum(amount) AS spend, count(*) AS orders
  FROM landed_orders JOIN line_totals USING (order_id)
  WHERE status = 'placed' OR status = 'shipped' GROUP BY customer_id)
SELECT CAST(customer_id AS INTEGER) AS customer_id, email, full_name,
       CAST(spend AS DECIMAL(14,2)) AS lifetime_spend, CAST(orders AS INTEGER) AS orders_count
FROM buyers JOIN landed_customers USING (customer_id)"""

TOP_10_CUSTOMERS_LIFETIME_SPEND_SQL = f"""
SELECT * FROM ({CUSTOMER_LIFETIME_SPEND_SQL}) ORDER BY lifetime_spend DESC, customer_id LIMIT 10"""

DAILY_METRICS_SQL = f"""
WITH {_SOLD_ORDERS}
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS date, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(14,2)) AS total_revenue,
       CAST(CAST((CAST(sum(amount) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            / 100 AS DECIMAL(14,2)) AS average_order_value
FROM sold GROUP BY 1"""

MONTHLY_REVENUE_SQL = f"""
WITH {_SOLD_ORDERS}
SELECT CAST(date_trunc('month', CAST(timezone('UTC', order_ts) AS DATE)) AS DATE) AS month, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(24,2)) AS total_revenue,
       CAST(CAST((CAST(sum(amount) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            / 100 AS DECIMAL(24,2)) AS average_order_value
FROM sold GROUP BY 1"""

CATEGORY_REVENUE_SQL = f"""
WITH {_SOLD_ORDERS}
SELECT category, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders_count,
       CAST(sum(quantity * unit_price) AS DECIMAL(24,2)) AS revenue
FROM landed_order_items SEMI JOIN sold USING (order_id) GROUP BY category"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {_SOLD_ORDERS}
SELECT c.country_code, count(DISTINCT customer_id) AS customers_count, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(24,2)) AS revenue
FROM sold JOIN landed_customers c USING (customer_id)
GROUP BY c.country_code"""

REVENUE_BY_CURRENCY_SQL = f"""
WITH {_SOLD_ORDERS}
SELECT currency, count(*) AS orders_count, CAST(sum(amount) AS DECIMAL(24,2)) AS revenue
FROM sold GROUP BY currency"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH lines AS (SELECT order_id, sum(quantity * unit_price) AS rev FROM landed_order_items GROUP BY order_id)
SELECT CAST(c.customer_id AS INTEGER) AS customer_id, count(o.order_id) AS orders_count,
       timezone('UTC', min(o.order_ts)) AS first_order_ts, timezone('UTC', max(o.order_ts)) AS last_order_ts,
       count(*) FILTER (WHERE o.status IN ('cancelled', 'refunded')) AS cancelled_or_refunded,
       CAST(coalesce(sum(l.rev) FILTER (WHERE o.status IN ('placed', 'shipped')), 0) AS DECIMAL(24,2)) AS spend
FROM landed_customers c
LEFT JOIN landed_orders o ON o.customer_id = c.customer_id
LEFT JOIN lines l ON l.order_id = o.order_id
GROUP BY c.customer_id"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH lines AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(24,2)) AS items_total
               FROM landed_order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, l.items_total,
       CAST(o.total_amount - l.items_total AS DECIMAL(25,2)) AS difference
FROM landed_orders o LEFT JOIN lines l ON l.order_id = o.order_id
WHERE o.total_amount IS NULL OR l.items_total IS NULL OR o.total_amount <> l.items_total"""

ITEMS_WITH_ORDERS_SQL = """
SELECT oi.order_id, oi.line_no, oi.sku, oi.quantity, oi.unit_price, o.customer_id,
       timezone('UTC', o.order_ts) AS order_ts, o.status
FROM landed_order_items oi JOIN landed_orders o ON o.order_id = oi.order_id"""

ORDER_REVENUE_SQL = """
SELECT o.order_id, o.customer_id, o.status, count(*) AS line_count, CAST(sum(oi.quantity) AS BIGINT) AS units,
       CAST(sum(oi.quantity * oi.unit_price) AS DECIMAL(24,2)) AS order_revenue
FROM landed_orders o JOIN landed_order_items oi ON oi.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.status"""

# Data quality -----------------------------------------------------------------------------

DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = f"""
SELECT lower(email) AS email_lower, CAST(count(*) AS INTEGER) AS duplicate_count,
       min({_date('signup_date')}) AS earliest_signup_date,
       list(customer_id ORDER BY {_date('signup_date')} NULLS LAST, customer_id NULLS LAST) AS customer_ids
FROM raw_customers
GROUP BY lower(email)
HAVING count(*) > 1
ORDER BY duplicate_count DESC, email_lower NULLS LAST"""

ORDERS_MISSING_CUSTOMERS_SQL = f"""
SELECT o.* FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
  AND NOT EXISTS (SELECT 1 FROM landed_customers c WHERE c.customer_id = o.customer_id)
ORDER BY {_ts('o.order_ts')} NULLS LAST"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
  AND NOT EXISTS (SELECT 1 FROM landed_orders o WHERE o.order_id = i.order_id)"""

ORDER_STATUS_CHANGES_SQL = f"""
SELECT DISTINCT r.order_id, l.status AS stored_status, {_status('r.status')} AS delivered_status
FROM raw_orders r JOIN landed_orders l ON l.order_id = r.order_id
WHERE {_status('r.status')} IS NULL OR {_status('r.status')} <> l.status"""

NOT_NULL_VIOLATIONS_SQL = f"""
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM raw_customers
UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE nullif(email, '') IS NULL) FROM raw_customers
UNION ALL SELECT 'customers', 'signup_date', count(*) FILTER (WHERE {_date('signup_date')} IS NULL) FROM raw_customers
UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_orders
UNION ALL SELECT 'orders', 'order_ts', count(*) FILTER (WHERE {_ts('order_ts')} IS NULL) FROM raw_orders
UNION ALL SELECT 'orders', 'status', count(*) FILTER (WHERE nullif(status, '') IS NULL) FROM raw_orders
UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'order_items', 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM raw_order_items
UNION ALL SELECT 'order_items', 'sku', count(*) FILTER (WHERE nullif(sku, '') IS NULL) FROM raw_order_items
UNION ALL SELECT 'order_items', 'quantity', count(*) FILTER (WHERE {_int('quantity')} IS NULL) FROM raw_order_items
UNION ALL SELECT 'order_items', 'unit_price', count(*) FILTER (WHERE {_dec('unit_price')} IS NULL) FROM raw_order_items"""

CHECK_VIOLATIONS_SQL = f"""
SELECT 'email_lowercase' AS check_name, count(*) FILTER (WHERE email <> lower(email)) AS violations FROM raw_customers
UNION ALL SELECT 'status_allowed', count(*) FILTER (WHERE status NOT IN {_ALLOWED}) FROM raw_orders
UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE {_int('quantity')} <= 0) FROM raw_order_items
UNION ALL SELECT 'unit_price_nonnegative', count(*) FILTER (WHERE {_dec('unit_price')} < 0) FROM raw_order_items"""

PRIMARY_KEY_CONFLICTS_SQL = """
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS batch_rows,
       customer_id IN (SELECT customer_id FROM landed_customers) AS stored
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) > 1 OR customer_id IN (SELECT customer_id FROM landed_customers)
UNION ALL
SELECT 'orders', CAST(order_id AS VARCHAR), count(*), order_id IN (SELECT order_id FROM landed_orders)
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(*) > 1 OR order_id IN (SELECT order_id FROM landed_orders)
UNION ALL
SELECT 'order_items', CAST(order_id AS VARCHAR) || ',' || CAST(line_no AS VARCHAR), count(*),
       (order_id, line_no) IN (SELECT (order_id, line_no) FROM landed_order_items)
FROM raw_order_items WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no
HAVING count(*) > 1 OR (order_id, line_no) IN (SELECT (order_id, line_no) FROM landed_order_items)"""

UNIQUE_EMAIL_CONFLICTS_SQL = f"""
SELECT {_email('email')} AS email, count(*) AS batch_rows, count(DISTINCT customer_id) AS distinct_ids,
       {_email('email')} IN (SELECT email FROM landed_customers WHERE email IS NOT NULL) AS stored
FROM raw_customers WHERE email IS NOT NULL
GROUP BY 1
HAVING count(*) > 1 OR {_email('email')} IN (SELECT email FROM landed_customers WHERE email IS NOT NULL)"""

FOREIGN_KEY_GAPS_SQL = """
SELECT 'orders.customer_id' AS relation, customer_id AS child_key, count(*) AS child_rows
FROM raw_orders o WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
  AND customer_id NOT IN (SELECT customer_id FROM landed_customers)
GROUP BY customer_id
UNION ALL
SELECT 'order_items.order_id', order_id, count(*)
FROM raw_order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  AND order_id NOT IN (SELECT order_id FROM landed_orders)
GROUP BY order_id"""

LANDING_CONSTRAINT_AUDIT_SQL = """
SELECT 'not_null:customers.customer_id' AS constraint_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM landed_customers
UNION ALL SELECT 'not_null:customers.email', count(*) FILTER (WHERE email IS NULL) FROM landed_customers
UNION ALL SELECT 'not_null:customers.signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM landed_customers
UNION ALL SELECT 'not_null:orders.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM landed_orders
UNION ALL SELECT 'not_null:orders.customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM landed_orders
UNION ALL SELECT 'not_null:orders.order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM landed_orders
UNION ALL SELECT 'not_null:orders.status', count(*) FILTER (WHERE status IS NULL) FROM landed_orders
UNION ALL SELECT 'not_null:order_items.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM landed_order_items
UNION ALL SELECT 'not_null:order_items.line_no', count(*) FILTER (WHERE line_no IS NULL) FROM landed_order_items
UNION ALL SELECT 'not_null:order_items.sku', count(*) FILTER (WHERE sku IS NULL) FROM landed_order_items
UNION ALL SELECT 'not_null:order_items.quantity', count(*) FILTER (WHERE quantity IS NULL) FROM landed_order_items
UNION ALL SELECT 'not_null:order_items.unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM landed_order_items
UNION ALL SELECT 'check:email_lowercase', count(*) FILTER (WHERE email <> lower(email)) FROM landed_customers
UNION ALL SELECT 'check:status_allowed', count(*) FILTER (WHERE status NOT IN ('placed', 'shipped', 'cancelled', 'refunded')) FROM landed_orders
UNION ALL SELECT 'check:quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM landed_order_items
UNION ALL SELECT 'check:unit_price_nonnegative', count(*) FILTER (WHERE unit_price < 0) FROM landed_order_items
UNION ALL SELECT 'primary_key:customers', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM landed_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'primary_key:orders', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM landed_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'primary_key:order_items', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM landed_order_items WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no HAVING count(*) > 1)
UNION ALL SELECT 'unique:customers.email', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM landed_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'foreign_key:orders.customer_id', count(*) FROM landed_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM landed_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'foreign_key:order_items.order_id', count(*) FROM landed_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM landed_orders WHERE order_id IS NOT NULL)"""


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for col, is_text in columns:
        empty = f"count(*) FILTER (WHERE {col} = '')" if is_text else "0"
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, {empty} AS empty_count, "
                     f"count(DISTINCT {col}) AS distinct_count FROM {table}")
    return "\nUNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL ".join([
    _profile("raw_customers", [("customer_id", False), ("email", True), ("full_name", True),
                               ("signup_date", True), ("country_code", True), ("is_active", True)]),
    _profile("raw_orders", [("order_id", False), ("customer_id", False), ("order_ts", True), ("status", True),
                            ("total_amount", True), ("currency", True)]),
    _profile("raw_order_items", [("order_id", False), ("line_no", False), ("sku", True), ("quantity", True),
                                 ("unit_price", True), ("category", True)]),
])


REPEATED_DELIVERY_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS extra_copies FROM (SELECT {cols}, count(*) AS n FROM {t} GROUP BY {cols})"
    for t, cols in [
        ("raw_customers", "customer_id, email, full_name, signup_date, country_code, is_active"),
        ("raw_orders", "order_id, customer_id, order_ts, status, total_amount, currency"),
        ("raw_order_items", "order_id, line_no, sku, quantity, unit_price, category"),
        ("marketing_contacts", "contact_id, email, created_at, updated_at, source, consent"),
    ])

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["raw_customers", "raw_orders", "raw_order_items", "order_feed", "marketing_contacts",
              "landed_customers", "landed_orders", "landed_order_items"])


def delivery_pipeline_ctes() -> str:
    """The WITH body tagging customers (cust_r2), orders (ord_r2) and lines (item_r2)."""
    return f"{_TAGGED_CUSTOMERS}, {_TAGGED_ORDERS}, {_TAGGED_ITEMS}"


HOT_KEY_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS key_value, "
    f"count(*) AS rows, count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} GROUP BY {k} "
    f"ORDER BY rows DESC, key_value NULLS FIRST LIMIT 5)"
    for t, c, k in [("raw_customers", "email", _email("email")), ("raw_orders", "customer_id", "customer_id"),
                    ("raw_order_items", "order_id", "order_id"), ("raw_order_items", "sku", "sku")])
