"""Runnable jobs: each reads the shop tables from a folder and returns its result.

Every job has the signature ``job(spark, tables_dir)``; ``tables_dir`` holds
one ``<table>.parquet`` dataset per table. Reports run at the standard
reporting date, the day after the order history closes, and with the
standard segment thresholds unless the job says otherwise. Jobs that export
or store results write under the session's shared folder (see
``shoplens.sources.tables.shared_root``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.segments import CHURNED, Thresholds
from shoplens.plans import (
    campaigns as campaign_plans,
    clusters,
    forecasts,
    history,
    identity,
    imports,
    incremental,
    masking,
    quality,
    recommendations,
    retention,
    sales,
    sketches,
    stand_in,
    storage,
)
from shoplens.streaming import arrivals, landing
from shoplens.sources.csv import export_result, write_csv
from shoplens.sources.catalog import create_missing_tables, create_namespace
from shoplens.sources.tables import lasting_folder, read_shop, read_table, run_folder

# The standard reporting date: the first day after the stored order history.
REPORT_DATE = dt.date(2025, 7, 1)
# A past reporting date for historical snapshots and segment movements.
HISTORY_DATE = dt.date(2025, 1, 1)
# Thresholds suited to a large shop, where the standard ones make most buyers VIP.
LARGE_SHOP_THRESHOLDS = Thresholds(20, Decimal("5000.00"), 8, 60, 180)


def monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend report, exported as headed CSV."""
    lines = read_table(spark, tables_dir, "order_lines")
    report = sales.monthly_revenue(lines)
    return export_result(report, run_folder(spark, "monthly_revenue"), ["order_month"])


def customer_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.customer_order_summary(shop.customers, shop.order_lines)


def rfm_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.rfm_metrics(shop.customers, shop.order_lines, REPORT_DATE)


def rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment report at the reporting date, exported as headed CSV."""
    shop = read_shop(spark, tables_dir)
    report = retention.rfm_segments(shop.customers, shop.order_lines, REPORT_DATE)
    return export_result(report, run_folder(spark, "rfm_segments"), retention.segment_order())


def rfm_segments_custom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.rfm_segments(
        shop.customers, shop.order_lines, REPORT_DATE, LARGE_SHOP_THRESHOLDS
    )


def trailing_year_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.trailing_year_rfm(shop.customers, shop.order_lines, HISTORY_DATE, 365)


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.top_products(shop.products, shop.order_lines, 10)


def top_products_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.top_products_per_category(shop.products, shop.order_lines, 3)


def category_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.category_revenue(shop.products, shop.order_lines)


def monthly_category_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.monthly_category_revenue(shop.products, shop.order_lines)


def country_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.country_revenue(shop.customers, shop.order_lines)


def monthly_average_order_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_average_order_value(read_table(spark, tables_dir, "order_lines"))


def basket_size_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_distribution(read_table(spark, tables_dir, "order_lines"))


def order_price_vs_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.order_price_vs_catalog(shop.products, shop.order_lines)


def enrich_lines_with_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.enrich_lines_with_products(shop.products, shop.order_lines)


def trailing_year_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.trailing_year_lines(read_table(spark, tables_dir, "order_lines"), REPORT_DATE)


def dataset_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.dataset_summary(shop.customers, shop.products, shop.order_lines)


def product_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_pairs(read_table(spark, tables_dir, "order_lines"))


def format_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.format_revenue(read_table(spark, tables_dir, "order_lines"))


def new_vs_returning_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.new_vs_returning_monthly(read_table(spark, tables_dir, "order_lines"))


def segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    segments = retention.rfm_segments(shop.customers, shop.order_lines, REPORT_DATE)
    return retention.segment_summary(segments, shop.customers)


def segment_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win-back list: the Churned customers at the reporting date, exported as headed CSV."""
    shop = read_shop(spark, tables_dir)
    segments = retention.rfm_segments(shop.customers, shop.order_lines, REPORT_DATE)
    members = retention.segment_members(segments, [CHURNED])
    return export_result(members, run_folder(spark, "segment_members"), retention.segment_order())


def campaign_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    campaigns = read_table(spark, tables_dir, "campaigns")
    return retention.campaign_members(campaigns, shop.customers, shop.order_lines)


def inactive_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.inactive_customers(shop.customers, shop.order_lines)


def signup_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.signup_cohort_retention(shop.customers, shop.order_lines)


def monthly_segment_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.monthly_segment_snapshots(shop.customers, shop.order_lines)


def segment_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return retention.segment_transitions(
        shop.customers, shop.order_lines, HISTORY_DATE, REPORT_DATE
    )


def _shop_dict(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    shop = read_shop(spark, tables_dir)
    return {"customers": shop.customers, "products": shop.products, "order_lines": shop.order_lines}


def _store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to the new ``folder`` and return the stored table."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_shop_dict(spark, tables_dir))


def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(_shop_dict(spark, tables_dir))


def check_unique_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_email(read_table(spark, tables_dir, "customers"))


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return quality.check_foreign_keys(shop.customers, shop.products, shop.order_lines)


def check_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return quality.check_lengths(shop.customers, shop.products)


def check_order_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_order_consistency(read_table(spark, tables_dir, "order_lines"))


def check_signup_before_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return quality.check_signup_before_order(shop.customers, shop.order_lines)


def filter_valid_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return quality.filter_valid_references(shop.customers, shop.products, shop.order_lines)


def dedupe_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_products(read_table(spark, tables_dir, "products"))


def dedupe_basket_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_basket_lines(read_table(spark, tables_dir, "order_lines"))


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report of violation counts, stored as a table."""
    shop = read_shop(spark, tables_dir)
    report = quality.data_quality_report(shop.customers, shop.products, shop.order_lines)
    return _store(report, run_folder(spark, "data_quality_report"))


def import_line_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed import of the landed line rows; invalid rows are stored in quarantine."""
    folder = run_folder(spark, "import_line_files")
    valid, quarantine = imports.import_line_files(read_table(spark, tables_dir, "line_imports"))
    _store(quarantine, f"{folder}/quarantine")
    return _store(valid, f"{folder}/lines")


def import_customer_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "import_customer_files")
    valid, quarantine = imports.import_customer_files(
        read_table(spark, tables_dir, "customer_imports")
    )
    _store(quarantine, f"{folder}/quarantine")
    return _store(valid, f"{folder}/customers")


def upsert_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed lines into the order lines; the merged table is stored."""
    folder = run_folder(spark, "upsert_order_lines")
    merged, quarantine = imports.upsert_order_lines(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "line_imports")
    )
    _store(quarantine, f"{folder}/quarantine")
    return _store(merged, f"{folder}/order_lines")


def upsert_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "upsert_customers")
    merged, quarantine = imports.upsert_customers(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_imports")
    )
    _store(quarantine, f"{folder}/quarantine")
    return _store(merged, f"{folder}/customers")


# The reporting date after the landed files: the day after the last landing.
REFRESH_DATE = dt.date(2025, 9, 3)


def refreshed_rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both feeds, store the merged tables, then export segments at the refresh date."""
    folder = run_folder(spark, "refreshed_rfm_segments")
    customers, c_quarantine = imports.upsert_customers(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_imports")
    )
    lines, l_quarantine = imports.upsert_order_lines(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "line_imports")
    )
    _store(c_quarantine, f"{folder}/quarantine/customers")
    _store(l_quarantine, f"{folder}/quarantine/order_lines")
    customers = _store(customers, f"{folder}/customers")
    lines = _store(lines, f"{folder}/order_lines")
    report = retention.rfm_segments(customers, lines, REFRESH_DATE)
    return export_result(report, f"{folder}/segments", retention.segment_order())


# Seed of the stand-in data streams; any fixed value gives repeatable draws.
SEED = 42
# Namespace of the shop's catalog tables.
SHOP_NAMESPACE = "shop"


def approx_monthly_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_monthly_buyers(read_table(spark, tables_dir, "order_lines"))


def approx_product_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_product_reach(read_table(spark, tables_dir, "order_lines"))


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_products(read_table(spark, tables_dir, "order_lines"), 0.01)


def spend_percentiles_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    segments = retention.rfm_segments(shop.customers, shop.order_lines, REPORT_DATE)
    return sketches.spend_percentiles_by_segment(segments)


def customer_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_groups(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_imports")
    )


def weighted_sample_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.weighted_sample_customers(read_table(spark, tables_dir, "order_lines"), 10_000, SEED)


def assign_basket_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.assign_basket_sizes(read_table(spark, tables_dir, "order_lines"), SEED)


def assign_signup_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.assign_signup_dates(read_table(spark, tables_dir, "customers"), REPORT_DATE, SEED)


def assign_pareto_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return stand_in.assign_pareto_weights(shop.customers, shop.products, SEED)


def expand_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.expand_rows(read_table(spark, tables_dir, "order_lines"))


def renumber_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.renumber_order_lines(read_table(spark, tables_dir, "order_lines"), 1)


def snap_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.snap_prices(read_table(spark, tables_dir, "products"))


def price_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in.price_snapshots(read_table(spark, tables_dir, "products"), Decimal("0.97"))


def clip_text_to_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clip_text_to_schema(read_table(spark, tables_dir, "customers"))


def revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = read_shop(spark, tables_dir)
    return sales.revenue_reconciliation(shop.customers, shop.products, shop.order_lines)


def create_shop_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog setup of the shop namespace under the shared folder."""
    return storage.create_shop_schema(spark, SHOP_NAMESPACE, run_folder(spark, "shop_namespace"))


def reload_shop_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded reload of the shop namespace from the stored tables."""
    create_namespace(spark, SHOP_NAMESPACE, run_folder(spark, "shop_namespace"))
    create_missing_tables(spark, SHOP_NAMESPACE)
    return storage.reload_shop_tables(spark, SHOP_NAMESPACE, _shop_dict(spark, tables_dir))


def export_tables_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.export_tables_csv(_shop_dict(spark, tables_dir), run_folder(spark, "export_tables_csv"))


def write_lines_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.write_lines_by_month(
        read_table(spark, tables_dir, "order_lines"), lasting_folder(spark, "order_lines_by_month", tables_dir)
    )


def _line_landing(spark: SparkSession, tables_dir: str) -> landing.LandingStream:
    """The landed order-line rows of ``tables_dir`` as a file stream.

    All jobs on the stream share its checkpoint and output, so each landed file is read once.

    The table may be one file or a folder of part files. A stream takes a single file only
    through a pattern, so the path is written as one that matches just this name.
    """
    return landing.LandingStream(
        source=f"{tables_dir.rstrip('/')}/[l]ine_imports.parquet",
        output=lasting_folder(spark, "landed_lines", tables_dir, growing=["line_imports"]),
    )


def stream_line_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into the typed line table (checkpointed, restartable)."""
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    return landing.current_lines(spark, stream)


def stream_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    return landing.stream_monthly_revenue(spark, stream)


def stream_customer_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    return landing.stream_customer_recency(spark, stream)


def stream_dedupe_line_imports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    return landing.line_versions(spark, stream)


def stream_late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, landed lines whose order date is 30 or more days old, and their revenue."""
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    return landing.stream_late_lines(spark, stream)


def incremental_rfm_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer summary kept current by merging each landing day into stored state."""
    return incremental.incremental_rfm_state(
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "line_imports"),
        lasting_folder(
            spark, "incremental_rfm_state", tables_dir, growing=["line_imports"], fixed=["order_lines"]),
    )


def category_segment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories each segment buys, at the reporting date."""
    shop = read_shop(spark, tables_dir)
    return retention.category_segment_mix(shop.customers, shop.products, shop.order_lines, REPORT_DATE)


def repeat_purchase_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical days between a customer's orders, per segment at the reporting date."""
    shop = read_shop(spark, tables_dir)
    return retention.repeat_purchase_gap(shop.customers, shop.order_lines, REPORT_DATE)


# The date of the repurchase forecast: late enough to learn from, early enough to be judged.
FORECAST_DATE = dt.date(2025, 4, 1)


def repurchase_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each buyer is to order within 90 days of the forecast date."""
    shop = read_shop(spark, tables_dir)
    return forecasts.repurchase_forecast(shop.customers, shop.order_lines, FORECAST_DATE)


def product_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products per buyer for upsell mailings."""
    shop = read_shop(spark, tables_dir)
    return recommendations.product_recommendations(shop.customers, shop.products, shop.order_lines)


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer record; the history and the quarantined rows are stored."""
    folder = run_folder(spark, "customer_history")
    versions, quarantine = history.customer_history(
        read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_imports"))
    _store(quarantine, f"{folder}/quarantine")
    return _store(versions, f"{folder}/customer_history")


def revenue_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue before and after the landed lines, with the reasons of each change."""
    return history.revenue_restatement(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "line_imports"))


def campaign_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders and revenue of every campaign in the 30 days around its date."""
    shop = read_shop(spark, tables_dir)
    return campaign_plans.campaign_results(
        read_table(spark, tables_dir, "campaigns"), shop.customers, shop.order_lines)


def load_valid_shop_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all sound rows into the shop namespace; the rejected ones with their reasons."""
    folder = run_folder(spark, "shop_namespace")
    create_namespace(spark, SHOP_NAMESPACE, folder)
    return storage.load_valid_shop_rows(spark, SHOP_NAMESPACE, _shop_dict(spark, tables_dir))


# Session setting with the secret behind the invented names of a staging copy.
MASKING_SEED = "spark.shoplens.maskingSeed"


def masked_staging_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store copies of the shop tables for staging; names and emails are invented.

    Set ``MASKING_SEED`` to a secret of your own: the one used without it is public.
    """
    folder, shop = run_folder(spark, "masked_staging_copy"), read_shop(spark, tables_dir)
    _store(shop.products.distinct(), f"{folder}/products")
    _store(shop.order_lines.distinct(), f"{folder}/order_lines")
    seed = spark.conf.get(MASKING_SEED, "for trial runs only")
    return _store(masking.masked_customers(shop.customers, seed), f"{folder}/customers")


def merge_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of each person and move their lines; both tables and the merges are stored."""
    folder, shop = run_folder(spark, "merge_duplicate_customers"), read_shop(spark, tables_dir)
    landed = read_table(spark, tables_dir, "customer_imports")
    people = _store(identity.merged_people(shop.customers, landed), f"{folder}/merged_into")
    lines, _ = imports.upsert_order_lines(shop.order_lines, read_table(spark, tables_dir, "line_imports"))
    lines = _store(identity.move_lines(lines, people), f"{folder}/order_lines")
    customers, _ = imports.upsert_customers(shop.customers, landed)
    return _store(identity.people_with_orders(customers, people, lines), f"{folder}/customers")


def product_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of every product in the four weeks after the forecast date, and the stock to hold."""
    shop = read_shop(spark, tables_dir)
    return forecasts.product_demand_forecast(shop.products, shop.order_lines, FORECAST_DATE)


def repair_quarantined_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that were only spelled differently; the merged lines and the rest are stored."""
    folder = run_folder(spark, "repair_quarantined_lines")
    repaired, merged, quarantine = imports.repair_quarantined_lines(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "line_imports"))
    _store(merged, f"{folder}/order_lines")
    _store(quarantine, f"{folder}/quarantine")
    return _store(repaired, f"{folder}/repaired")


def campaign_contact_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each campaign contacts; their names and emails are exported as CSV."""
    folder, shop = run_folder(spark, "campaign_contact_plan"), read_shop(spark, tables_dir)
    plan = _store(campaign_plans.campaign_contact_plan(
        read_table(spark, tables_dir, "campaigns"), shop.customers, shop.order_lines), f"{folder}/plan")
    write_csv(campaign_plans.mailing_lists(plan, shop.customers), f"{folder}/mailing_lists")
    return plan


def customer_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five groups of buyers by recency, frequency and spend at the reporting date."""
    folder, shop = run_folder(spark, "customer_clusters"), read_shop(spark, tables_dir)
    return _store(clusters.customer_clusters(shop.customers, shop.order_lines, REPORT_DATE), folder)


def stream_held_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both landings; lines of known customers are released to a stored table."""
    lines = _line_landing(spark, tables_dir)
    people = landing.LandingStream(
        source=f"{tables_dir.rstrip('/')}/[c]ustomer_imports.parquet",
        output=lasting_folder(spark, "landed_customers", tables_dir, growing=["customer_imports"]),
        table="customer_imports")
    landing.run_landing_stream(spark, lines)
    landing.run_landing_stream(spark, people)
    found = arrivals.held_lines(
        read_table(spark, tables_dir, "customers"), landing.parsed_rows(spark, lines), landing.parsed_rows(spark, people))
    _store(found.where("released_at is not null").select(*imports.POSITION, *imports.LINE_COLUMNS),
           run_folder(spark, "released_lines"))
    return found.select("file_name", "row_no", "received_at", "order_item_id", "customer_id", "released_at")


def stream_new_vips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines and report every customer once when they first become a VIP."""
    stream = _line_landing(spark, tables_dir)
    landing.run_landing_stream(spark, stream)
    found = arrivals.new_vips(read_table(spark, tables_dir, "order_lines"), landing.parsed_rows(spark, stream))
    return arrivals.report_once(spark, found, lasting_folder(
        spark, "new_vips", tables_dir, growing=["line_imports"], fixed=["order_lines"]))
