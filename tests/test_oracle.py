"""Every query with a SQL statement matches DuckDB on the stored tables and the dirty copy."""

import pytest

from oracle import assert_same, duck
from shoplens import jobs
from shoplens.plans import (
    campaigns,
    history,
    imports,
    quality,
    recommendations,
    retention,
    sales,
    stand_in,
    storage,
)
from shoplens.streaming import landing

CASES = {
    "monthly_revenue": (jobs.monthly_revenue_job, sales.MONTHLY_REVENUE_SQL),
    "customer_order_summary": (jobs.customer_order_summary_job, retention.CUSTOMER_ORDER_SUMMARY_SQL),
    "rfm_metrics": (jobs.rfm_metrics_job, retention.RFM_METRICS_SQL),
    "rfm_segments": (jobs.rfm_segments_job, retention.RFM_SEGMENTS_SQL),
    "rfm_segments_custom": (jobs.rfm_segments_custom_job, retention.RFM_SEGMENTS_CUSTOM_SQL),
    "trailing_year_rfm": (jobs.trailing_year_rfm_job, retention.TRAILING_YEAR_RFM_SQL),
    "top_products": (jobs.top_products_job, sales.TOP_PRODUCTS_SQL),
    "top_products_per_category": (jobs.top_products_per_category_job, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "category_revenue": (jobs.category_revenue_job, sales.CATEGORY_REVENUE_SQL),
    "monthly_category_revenue": (jobs.monthly_category_revenue_job, sales.MONTHLY_CATEGORY_REVENUE_SQL),
    "country_revenue": (jobs.country_revenue_job, sales.COUNTRY_REVENUE_SQL),
    "monthly_average_order_value": (jobs.monthly_average_order_value_job, sales.MONTHLY_AVERAGE_ORDER_VALUE_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution_job, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    "order_price_vs_catalog": (jobs.order_price_vs_catalog_job, sales.ORDER_PRICE_VS_CATALOG_SQL),
    "enrich_lines_with_products": (jobs.enrich_lines_with_products_job, sales.ENRICH_LINES_WITH_PRODUCTS_SQL),
    "trailing_year_lines": (jobs.trailing_year_lines_job, sales.TRAILING_YEAR_LINES_SQL),
    "dataset_summary": (jobs.dataset_summary_job, sales.DATASET_SUMMARY_SQL),
    "product_pairs": (jobs.product_pairs_job, sales.PRODUCT_PAIRS_SQL),
    "new_vs_returning_monthly": (jobs.new_vs_returning_monthly_job, sales.NEW_VS_RETURNING_MONTHLY_SQL),
    "segment_summary": (jobs.segment_summary_job, retention.SEGMENT_SUMMARY_SQL),
    "segment_members": (jobs.segment_members_job, retention.SEGMENT_MEMBERS_SQL),
    "inactive_customers": (jobs.inactive_customers_job, retention.INACTIVE_CUSTOMERS_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention_job, retention.SIGNUP_COHORT_RETENTION_SQL),
    "segment_transitions": (jobs.segment_transitions_job, retention.SEGMENT_TRANSITIONS_SQL),
    "check_not_null": (jobs.check_not_null_job, quality.CHECK_NOT_NULL_SQL),
    "check_primary_key": (jobs.check_primary_key_job, quality.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys_job, quality.CHECK_FOREIGN_KEYS_SQL),
    "check_lengths": (jobs.check_lengths_job, quality.CHECK_LENGTHS_SQL),
    "check_order_consistency": (jobs.check_order_consistency_job, quality.CHECK_ORDER_CONSISTENCY_SQL),
    "check_signup_before_order": (jobs.check_signup_before_order_job, quality.CHECK_SIGNUP_BEFORE_ORDER_SQL),
    "filter_valid_references": (jobs.filter_valid_references_job, quality.FILTER_VALID_REFERENCES_SQL),
    "dedupe_products": (jobs.dedupe_products_job, quality.DEDUPE_PRODUCTS_SQL),
    "dedupe_basket_lines": (jobs.dedupe_basket_lines_job, quality.DEDUPE_BASKET_LINES_SQL),
    "expand_rows": (jobs.expand_rows_job, stand_in.EXPAND_ROWS_SQL),
    "renumber_order_lines": (jobs.renumber_order_lines_job, stand_in.RENUMBER_ORDER_LINES_SQL),
    "snap_prices": (jobs.snap_prices_job, stand_in.SNAP_PRICES_SQL),
    "price_snapshot": (jobs.price_snapshot_job, stand_in.PRICE_SNAPSHOT_SQL),
    "clip_text_to_schema": (jobs.clip_text_to_schema_job, quality.CLIP_TEXT_TO_SCHEMA_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation_job, sales.REVENUE_RECONCILIATION_SQL),
    "import_line_files": (jobs.import_line_files_job, imports.IMPORT_LINE_FILES_SQL),
    "import_customer_files": (jobs.import_customer_files_job, imports.IMPORT_CUSTOMER_FILES_SQL),
    "upsert_order_lines": (jobs.upsert_order_lines_job, imports.UPSERT_ORDER_LINES_SQL),
    "upsert_customers": (jobs.upsert_customers_job, imports.UPSERT_CUSTOMERS_SQL),
    "refreshed_rfm_segments": (jobs.refreshed_rfm_segments_job, retention.REFRESHED_RFM_SEGMENTS_SQL),
    "campaign_members": (jobs.campaign_members_job, retention.CAMPAIGN_MEMBERS_SQL),
    "monthly_segment_snapshots": (jobs.monthly_segment_snapshots_job, retention.MONTHLY_SEGMENT_SNAPSHOTS_SQL),
    "stream_line_ingest": (jobs.stream_line_ingest_job, landing.STREAM_LINE_INGEST_SQL),
    "stream_monthly_revenue": (jobs.stream_monthly_revenue_job, landing.STREAM_MONTHLY_REVENUE_SQL),
    "stream_customer_recency": (jobs.stream_customer_recency_job, landing.STREAM_CUSTOMER_RECENCY_SQL),
    "stream_dedupe_line_imports": (jobs.stream_dedupe_line_imports_job, landing.STREAM_DEDUPE_LINE_IMPORTS_SQL),
    "format_revenue": (jobs.format_revenue_job, sales.FORMAT_REVENUE_SQL),
    "check_unique_email": (jobs.check_unique_email_job, quality.CHECK_UNIQUE_EMAIL_SQL),
    "data_quality_report": (jobs.data_quality_report_job, quality.DATA_QUALITY_REPORT_SQL),
    "create_shop_schema": (jobs.create_shop_schema_job, storage.CREATE_SHOP_SCHEMA_SQL),
    "export_tables_csv": (jobs.export_tables_csv_job, storage.EXPORT_TABLES_CSV_SQL),
    "write_lines_by_month": (jobs.write_lines_by_month_job, storage.WRITE_LINES_BY_MONTH_SQL),
    "load_valid_shop_rows": (jobs.load_valid_shop_rows_job, storage.LOAD_VALID_SHOP_ROWS_SQL),
    "repair_quarantined_lines": (jobs.repair_quarantined_lines_job, imports.REPAIR_QUARANTINED_LINES_SQL),
    "reload_shop_tables": (jobs.reload_shop_tables_job, storage.RELOAD_SHOP_TABLES_SQL),
    "category_segment_mix": (jobs.category_segment_mix_job, retention.CATEGORY_SEGMENT_MIX_SQL),
    "stream_late_lines": (jobs.stream_late_lines_job, landing.STREAM_LATE_LINES_SQL),
    "product_recommendations": (jobs.product_recommendations_job, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    "customer_history": (jobs.customer_history_job, history.CUSTOMER_HISTORY_SQL),
    "revenue_restatement": (jobs.revenue_restatement_job, history.REVENUE_RESTATEMENT_SQL),
    "campaign_results": (jobs.campaign_results_job, campaigns.CAMPAIGN_RESULTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, folder):
    tables = data_root / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    con = duck(tables)
    assert_same(job(spark, str(tables)), con, sql)
