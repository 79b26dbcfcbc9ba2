"""Each batch job against its DuckDB statement, on the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys in every column
that allows them.
"""

from __future__ import annotations


import pytest

from dockyard.plans import cleaning, fields, quality, reports
from dockyard.plans import duckdb_sql as S
from tests.compare import assert_same_rows
from tests.conftest import tables_folder

CASES = {
    "normalize_email": (fields.normalize_email_job, S.NORMALIZED_EMAILS_SQL),
    "timestamps_to_utc": (fields.timestamps_to_utc_job, S.ORDER_TIMES_IN_UTC_SQL),
    "coerce_numeric": (fields.coerce_numeric_job, S.NUMERIC_ORDER_LINES_SQL),
    "coerce_signup_date": (fields.coerce_signup_date_job, S.SIGNUP_DATES_SQL),
    "map_status": (fields.map_status_job, S.MAPPED_STATUSES_SQL),
    "default_invalid_status": (fields.default_invalid_status_job, S.DEFAULTED_STATUSES_SQL),
    "repair_price_sign": (fields.repair_price_sign_job, S.REPAIRED_PRICES_SQL),
    "validate_email": (fields.validate_email_job, S.EMAIL_VALIDITY_SQL),
    "validate_status": (fields.validate_status_job, S.STATUS_VALIDITY_SQL),
    "validate_positive_quantity": (fields.validate_positive_quantity_job, S.QUANTITY_VALIDITY_SQL),
    "conform_customer_types": (fields.conform_customer_types_job, S.CONFORMED_CUSTOMERS_SQL),
    "split_orders_by_customer": (quality.split_orders_by_customer_job, S.ORDERS_WITH_CUSTOMER_FLAG_SQL),
    "split_items_by_order": (quality.split_items_by_order_job, S.ITEMS_WITH_ORDER_FLAG_SQL),
    "clean_generic_table": (cleaning.clean_generic_table_job, S.CLEANED_CONTACTS_SQL),
    "clean_customers": (cleaning.clean_customers_job, S.CLEAN_CUSTOMERS_SQL),
    "clean_orders": (cleaning.clean_orders_job, S.CLEAN_ORDERS_SQL),
    "clean_order_items": (cleaning.clean_order_items_job, S.CLEAN_ORDER_ITEMS_SQL),
    "union_rejects": (cleaning.union_rejects_job, S.ORDER_LINE_REJECTS_SQL),
    "clean_all_tables": (cleaning.clean_all_tables_job, S.CLEAN_AND_REJECTED_COUNTS_SQL),
    "reject_summary": (cleaning.reject_summary_job, S.REJECT_COUNTS_BY_REASON_SQL),
    "reject_missing_keys": (cleaning.reject_missing_keys_job, S.MISSING_KEY_COUNTS_SQL),
    "dedup_customers_keep_earliest": (quality.dedup_customers_keep_earliest_job, S.EARLIEST_CUSTOMER_PER_EMAIL_SQL),
    "sku_revenue": (reports.sku_revenue_job, S.SKU_REVENUE_SQL),
    "top_10_skus": (reports.top_10_skus_job, S.TOP_10_SKUS_SQL),
    "top_10_customers_lifetime_spend": (reports.top_10_customers_lifetime_spend_job,
                                        S.TOP_10_CUSTOMERS_LIFETIME_SPEND_SQL),
    "customer_lifetime_spend": (reports.customer_lifetime_spend_job, S.CUSTOMER_LIFETIME_SPEND_SQL),
    "daily_metrics": (reports.daily_metrics_job, S.DAILY_METRICS_SQL),
    "monthly_revenue": (reports.monthly_revenue_job, S.MONTHLY_REVENUE_SQL),
    "category_revenue": (reports.category_revenue_job, S.CATEGORY_REVENUE_SQL),
    "revenue_by_country": (reports.revenue_by_country_job, S.REVENUE_BY_COUNTRY_SQL),
    "revenue_by_currency": (reports.revenue_by_currency_job, S.REVENUE_BY_CURRENCY_SQL),
    "customer_order_summary": (reports.customer_order_summary_job, S.CUSTOMER_ORDER_SUMMARY_SQL),
    "order_total_mismatch": (reports.order_total_mismatch_job, S.ORDER_TOTAL_MISMATCH_SQL),
    "join_items_orders": (reports.join_items_orders_job, S.ITEMS_WITH_ORDERS_SQL),
    "order_revenue": (reports.order_revenue_job, S.ORDER_REVENUE_SQL),
    "duplicate_customers_by_email": (quality.duplicate_customers_by_email_job, S.DUPLICATE_CUSTOMERS_BY_EMAIL_SQL),
    "orders_missing_customers": (quality.orders_missing_customers_job, S.ORDERS_MISSING_CUSTOMERS_SQL),
    "orphan_order_items": (quality.orphan_order_items_job, S.ORPHAN_ORDER_ITEMS_SQL),
    "order_status_changes": (quality.order_status_changes_job, S.ORDER_STATUS_CHANGES_SQL),
    "check_not_null": (quality.check_not_null_job, S.NOT_NULL_VIOLATIONS_SQL),
    "check_expression": (quality.check_expression_job, S.CHECK_VIOLATIONS_SQL),
    "check_primary_key": (quality.check_primary_key_job, S.PRIMARY_KEY_CONFLICTS_SQL),
    "check_unique_email": (quality.check_unique_email_job, S.UNIQUE_EMAIL_CONFLICTS_SQL),
    "check_foreign_key": (quality.check_foreign_key_job, S.FOREIGN_KEY_GAPS_SQL),
    "audit_landing_constraints": (quality.audit_landing_constraints_job, S.LANDING_CONSTRAINT_AUDIT_SQL),
    "raw_column_profile": (quality.raw_column_profile_job, S.RAW_COLUMN_PROFILE_SQL),
    "duplicate_delivery_rows": (quality.duplicate_delivery_rows_job, S.REPEATED_DELIVERY_ROWS_SQL),
    "table_row_counts": (quality.table_row_counts_job, S.TABLE_ROW_COUNTS_SQL),
    "hot_key_profile": (quality.hot_key_profile_job, S.HOT_KEY_PROFILE_SQL),
}

ORDERED = {"top_10_skus", "top_10_customers_lifetime_spend", "duplicate_customers_by_email"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    tables_dir = tables_folder(data_root, folder)
    job, statement = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, statement, ordered=name in ORDERED)
