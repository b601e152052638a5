"""Runnable jobs: each takes a Spark session and the folder holding the feeds.

A job reads the feeds it needs with their declared schemas, builds the plan
from the library's operators and returns the result DataFrame. Jobs whose
purpose is to write tables (staging, production, the star, extracts, reports)
write under a fresh folder of the shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import require_unique_keys
from tillroll.operators import aggregates, cleanse, contacts, generate, history, quality, totals, warehouse
from tillroll.operators.cleanse import build_production
from tillroll.operators.warehouse import DEFAULT_AS_OF, FACT_COLUMNS, Star
from tillroll.plans import active_buyers, behaviour, dashboard, erasure, incremental, merchandising, monitoring, nightly, pipeline, reports
from tillroll.plans.dimension_log import LoggedDimension, compared_versions
from tillroll.schemas import FEED_SCHEMAS
from tillroll.session import new_run_dir, shared_dir
from tillroll.sources.feeds import Feeds, read_feed, read_feeds
from tillroll.sources.sinks import read_csv, write_csv, write_json, write_table

RUN_AT = dt.datetime(2025, 1, 1)


def star_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Star:
    """The first-load star schema of the feeds in ``data_dir``.

    Built and written once per version of the feeds' rows, then read back, so
    reports run over the stored star instead of repeating the cleansing.
    """
    return pipeline.stored_star(spark, data_dir, as_of)


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table under a fresh run folder and return it read back."""
    path = os.path.join(new_run_dir(spark, purpose), "table")
    write_table(df, path)
    return spark.read.parquet(path)


def _csv_extract(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a headed CSV extract and return it read back with its schema."""
    path = os.path.join(new_run_dir(spark, purpose), "extract")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


# --- cleansing -------------------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_customers(read_feed(spark, data_dir, "shop_customers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_products(read_feed(spark, data_dir, "shop_products"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_transactions(read_feed(spark, data_dir, "shop_transactions"))


def clean_transaction_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.clean_transaction_items(read_feed(spark, data_dir, "shop_transaction_items"))


def row_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.row_rule_quarantine(read_feeds(spark, data_dir))


def unique_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.unique_key_quarantine(read_feeds(spark, data_dir))


def foreign_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.foreign_key_quarantine(read_feeds(spark, data_dir))


def clean_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "production")
    return pipeline.clean_to_production(spark, read_feeds(spark, data_dir), out, RUN_AT)


def first_customer_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.first_customer_per_email(read_feed(spark, data_dir, "shop_customers"))


def standardize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.standardize_contacts(read_feed(spark, data_dir, "shop_customers"))


def customers_by_standard_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.customers_by_standard_email(read_feed(spark, data_dir, "shop_customers"))


def recompute_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.recompute_line_totals(read_feed(spark, data_dir, "shop_transaction_items"))


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.recompute_order_totals(
        read_feed(spark, data_dir, "shop_transactions"), read_feed(spark, data_dir, "shop_transaction_items")
    )


# --- data quality ------------------------------------------------------------------


def null_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_cell_counts(read_feeds(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_counts(read_feeds(spark, data_dir))


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_violation_counts(read_feeds(spark, data_dir))


def line_total_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_total_mismatch_counts(read_feed(spark, data_dir, "shop_transaction_items"))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_counts(read_feeds(spark, data_dir))


def completeness_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_pct(read_feeds(spark, data_dir))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feeds(spark, data_dir).by_name()
    for name in ("customer_changes_feed", "product_changes_feed"):
        tables[name] = read_feed(spark, data_dir, name)
    return quality.duplicate_row_counts(tables)


def format_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.format_violation_counts(read_feeds(spark, data_dir))


def non_positive_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_positive_margin_products(read_feed(spark, data_dir, "shop_products"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_score(read_feeds(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-dimension report, saved as JSON with the non-zero details per dimension."""
    feeds = read_feeds(spark, data_dir)
    out = new_run_dir(spark, "quality_report")
    report = quality.data_quality_report(feeds)
    write_json(report, os.path.join(out, "summary"))
    details = quality.check_results(feeds)
    write_json(details.where("violations > 0"), os.path.join(out, "details"))
    return spark.read.schema(report.schema).json(os.path.join(out, "summary")).orderBy(
        quality.dimension_order()
    )


def weighted_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weighted_quality_score(read_feeds(spark, data_dir))


def quality_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_gate_status(read_feeds(spark, data_dir))


def generation_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.integrity_summary(read_feeds(spark, data_dir))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = quality.dataset_manifest(read_feeds(spark, data_dir))
    path = os.path.join(new_run_dir(spark, "manifest"), "manifest")
    write_json(manifest, path)
    return spark.read.schema(manifest.schema).json(path)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_freshness(read_feeds(spark, data_dir))


# --- star schema ---------------------------------------------------------------------


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    result = pipeline.build_star_schema(spark, data_dir, new_run_dir(spark, "star"))
    return result.star.fact.select(*FACT_COLUMNS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_date(read_feed(spark, data_dir, "shop_transactions"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_customers(build_production(read_feeds(spark, data_dir)).customers)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_products(build_production(read_feeds(spark, data_dir)).products)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = warehouse.dim_date(read_feed(spark, data_dir, "shop_transactions"))
    return aggregates.holiday_flags(dates, read_feed(spark, data_dir, "holidays"))


def fact_discount_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.fact_discount_amounts(star_of(spark, data_dir))


def customer_segment_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.customer_segment_attribute(star_of(spark, data_dir))


# Price bands used by the catalogue pages: upper bounds, then labels.
PRICE_BOUNDS = (1000, 5000, 15000)
PRICE_LABELS = ("Low", "Medium", "High", "Premium")


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    products = build_production(read_feeds(spark, data_dir)).products
    return aggregates.product_price_range(products, PRICE_BOUNDS, PRICE_LABELS)


def product_profit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.product_profit_margins(build_production(read_feeds(spark, data_dir)).products)


def agg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, aggregates.agg_daily_sales(star_of(spark, data_dir)), "agg_daily_sales")


def agg_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, aggregates.agg_product_performance(star_of(spark, data_dir)), "agg_product_performance")


def agg_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, aggregates.agg_customer_metrics(star_of(spark, data_dir)), "agg_customer_metrics")


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_daily_unique_customers(star_of(spark, data_dir))


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_monthly_unique_customers(star_of(spark, data_dir))


def approx_state_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_state_unique_customers(star_of(spark, data_dir))


# --- reports -----------------------------------------------------------------------


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(star_of(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales(star_of(spark, data_dir))


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spending_segments(star_of(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(star_of(spark, data_dir))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_distribution(star_of(spark, data_dir))


def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_performance(star_of(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(star_of(spark, data_dir))


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_profitability(star_of(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_sales(star_of(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_impact(star_of(spark, data_dir))


def run_analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star once (written), then run the ten reports over the written star."""
    work = new_run_dir(spark, "analytics")
    star = pipeline.build_star_schema(spark, data_dir, os.path.join(work, "build")).star
    return pipeline.run_analytics_reports(spark, star, os.path.join(work, "reports"))


#: Reports run where none are given; the second one shows how a failing report is recorded.
SQL_REPORTS = {
    "brand_revenue": """SELECT p.brand, SUM(f.line_total) FROM warehouse_fact_sales f
        JOIN warehouse_dim_products p ON f.product_key = p.product_key GROUP BY p.brand""",
    "broken": "SELECT no_such_column FROM warehouse_fact_sales",
    "city_buyers": """SELECT c.city, COUNT(DISTINCT f.customer_key) FROM warehouse_fact_sales f
        JOIN warehouse_dim_customers c ON f.customer_key = c.customer_key GROUP BY c.city""",
}


def run_sql_reports(spark: SparkSession, data_dir: str, reports: dict[str, str] | None = None) -> DataFrame:
    """Run the user's own SQL reports over the star; see :func:`tillroll.plans.pipeline.run_sql_reports`."""
    texts = SQL_REPORTS if reports is None else reports
    return pipeline.run_sql_reports(spark, star_of(spark, data_dir), new_run_dir(spark, "sql_reports"), texts)


def export_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "export")

    def built() -> Star:
        return pipeline.build_star_schema(spark, data_dir, os.path.join(work, "build")).star

    return pipeline.export_warehouse_csv(spark, built, os.path.join(work, "csv"))


def csv_roundtrip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.csv_roundtrip_load(spark, read_feeds(spark, data_dir), new_run_dir(spark, "csv_roundtrip"))


def stage_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.stage_raw_tables(spark, data_dir, new_run_dir(spark, "staging"), RUN_AT)


# --- dashboard ---------------------------------------------------------------------


def monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csv_extract(spark, dashboard.monthly_extract(star_of(spark, data_dir)), "monthly_extract")


def product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csv_extract(spark, dashboard.product_extract(star_of(spark, data_dir)), "product_extract")


def segment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csv_extract(spark, dashboard.segment_extract(star_of(spark, data_dir)), "segment_extract")


def state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csv_extract(spark, dashboard.state_extract(star_of(spark, data_dir)), "state_extract")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.executive_kpis(dashboard.monthly_extract(star_of(spark, data_dir)))


def monthly_trend_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_trend_by_name(dashboard.monthly_extract(star_of(spark, data_dir)))


def revenue_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_product_name(dashboard.product_extract(star_of(spark, data_dir)))


def product_measure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_measure_table(dashboard.product_extract(star_of(spark, data_dir)))


def summed_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.summed_margin_by_category(dashboard.product_extract(star_of(spark, data_dir)))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_summary(dashboard.segment_extract(star_of(spark, data_dir)))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.state_summary(dashboard.state_extract(star_of(spark, data_dir)))


def filtered_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-half 2024 Electronics and Books sales paid by UPI or Credit Card."""
    return dashboard.filtered_sales_kpis(
        star_of(spark, data_dir),
        date_from=dt.date(2024, 1, 1),
        date_to=dt.date(2024, 6, 30),
        categories=["Electronics", "Books"],
        payment_methods=["UPI", "Credit Card"],
        regions=None,
    )


# --- dimension history -----------------------------------------------------------------


def _merged_history(
    spark: SparkSession,
    initial: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: tuple[str, ...],
    purpose: str,
) -> DataFrame:
    """Store the first versions, merge the changes into them, store the merged history.

    The merge reads the stored dimension and writes a new folder (never the
    folder it reads). Merging the same changes into the merged history again
    leaves it unchanged. Each version is stored with the day from which it is
    found, ``valid_from``, for joins by date.
    """
    run = new_run_dir(spark, purpose)
    stored_path = os.path.join(run, "v0")
    write_table(initial, stored_path)
    stored = spark.read.parquet(stored_path)
    merged = history.merge_history(stored, history.daily_changes(changes, key, tracked), key, tracked)
    merged_path = os.path.join(run, "v1")
    write_table(history.with_validity_start(merged, key), merged_path)
    return spark.read.parquet(merged_path)


def _customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = build_production(read_feeds(spark, data_dir)).customers
    initial = history.initial_versions(accepted, "customer_id", history.CUSTOMER_TRACKED, history.DEFAULT_START)
    changes = read_feed(spark, data_dir, "customer_changes_feed")
    return _merged_history(spark, initial, changes, "customer_id", history.CUSTOMER_TRACKED, "customer_history")


def _product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = build_production(read_feeds(spark, data_dir)).products
    initial = history.initial_versions(accepted, "product_id", history.PRODUCT_TRACKED, history.DEFAULT_START)
    changes = read_feed(spark, data_dir, "product_changes_feed")
    return _merged_history(spark, initial, changes, "product_id", history.PRODUCT_TRACKED, "product_history")


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = history.customer_dimension_rows(_customer_history(spark, data_dir))
    require_unique_keys(versions, "customer_key")
    return versions


def scd2_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = history.product_dimension_rows(_product_history(spark, data_dir))
    require_unique_keys(versions, "product_key")
    return versions


def merge_second_change_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version both dimensions from the first change feeds, then merge the second delivery into them."""
    production = build_production(read_feeds(spark, data_dir))
    dimensions = (
        ("customer", production.customers, history.CUSTOMER_TRACKED, "state", F.lit(None).cast("decimal(12,2)").alias("price")),
        ("product", production.products, history.PRODUCT_TRACKED, F.lit(None).cast("string").alias("state"), "price"),
    )
    merged = []
    for name, accepted, tracked, state, price in dimensions:
        key, feed = f"{name}_id", f"{name}_changes_feed"
        root = new_run_dir(spark, f"{name}_dimension")
        stored = LoggedDimension(spark, root, FEED_SCHEMAS[feed], key, tracked)
        stored.start(accepted, history.DEFAULT_START)
        stored.merge(read_feed(spark, data_dir, feed))
        before = stored.versions()
        stored.merge(read_feed(spark, data_dir, f"{feed}_2"))
        versions = compared_versions(before, stored.versions(), key, tracked)
        merged.append(
            versions.select(F.lit(name).alias("dimension"), F.col(key).alias("member_id"), "effective_date", "end_date", state, price, "change")
        )
    return merged[0].unionByName(merged[1])


def _sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).fact.select(
        "item_id", "customer_id", "product_id", "line_total",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("sale_date"),
    )


def _with_sale_time_customer(lines: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Sold lines with the customer's version on the day of the sale."""
    customers = customer_history.select("customer_id", "valid_from", "effective_date", "end_date", "city", "state")
    return history.as_of_join(lines, customers, "customer_id", "sale_date", "c_")


def fact_point_in_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _product_history(spark, data_dir).select(
        "product_id", "valid_from", "effective_date", "end_date", "category", "price"
    )
    # Customers come second: their places are the widest fields, and lines move for each join.
    with_product = history.as_of_join(_sold_lines(spark, data_dir), products, "product_id", "sale_date", "p_")
    lines = _with_sale_time_customer(with_product, _customer_history(spark, data_dir))
    return lines.select(
        "item_id", "customer_id",
        F.col("c_effective_date").alias("customer_effective_date"),
        F.col("c_city").alias("city"), F.col("c_state").alias("state"),
        "product_id",
        F.col("p_effective_date").alias("product_effective_date"),
        F.col("p_category").alias("category"), F.col("p_price").alias("price"),
    )


def state_revenue_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    customer_history = _customer_history(spark, data_dir)
    lines = _with_sale_time_customer(_sold_lines(spark, data_dir), customer_history)
    current = customer_history.where("is_current").select("customer_id", "state")
    return history.revenue_by_state_views(lines, current)


def append_new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = build_production(read_feeds(spark, data_dir)).customers
    feed = read_feed(spark, data_dir, "customer_changes_feed")
    return history.append_new_members(
        stored, feed, "customer_id", "changed_at", ["email", "city", "state", "age_group"]
    )


# --- monitoring ----------------------------------------------------------------------


def load_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.load_lateness_profile(
        read_feed(spark, data_dir, "shop_transactions"), read_feed(spark, data_dir, "shop_transaction_items")
    )


def report_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven revenue sources over the one stored star of ``data_dir``."""
    return monitoring.report_revenue_reconciliation(star_of(spark, data_dir))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.revenue_anomaly_days(
        read_feed(spark, data_dir, "shop_transactions"), read_feed(spark, data_dir, "shop_transaction_items")
    )


def daily_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nightly run over the feeds; runs over the same folder share their last good star and reports."""
    source = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    root = os.path.join(shared_dir(spark), "tillroll", "refresh", source)
    return pipeline.daily_refresh_run(spark, data_dir, root, RUN_AT)


# --- incremental loading -------------------------------------------------------------


def publish_nightly_deliveries(spark: SparkSession, data_dir: str, min_clean_pct: float = 95) -> DataFrame:
    """Audit all delivered nights of orders and lines, publish or abort each, and return the verdicts."""
    feeds = read_feeds(spark, data_dir).by_name()
    store = nightly.NightlyStore(spark, new_run_dir(spark, "nightly"))
    return store.publish({name: feeds[name] for name in nightly.TABLES}, min_clean_pct).drop("run")


def incremental_fact_append(spark: SparkSession, data_dir: str, nights: int = 3) -> DataFrame:
    """Load all delivered batches into the fact, then return the stored fact.

    The history is loaded at once and the last ``nights`` batches one by one, each with its own
    commit. Each load opens the stored state afresh, as a restarted nightly job would.
    """
    feeds = read_feeds(spark, data_dir)
    production = build_production(feeds)
    # Stored once: every run reads them back, and a hot product's lines can be split.
    customer_ids = _written(spark, production.customers.select("customer_id"), "accepted_customers")
    products = _written(spark, production.products, "accepted_products")
    batches = feeds.items.select("batch_id").unionByName(feeds.transactions.select("batch_id")).distinct()
    latest = batches.orderBy(F.desc("batch_id")).limit(nights + 1).collect()
    state_root = new_run_dir(spark, "incremental_fact")
    for batch in reversed(latest):
        incremental.load_batches(
            spark, state_root, feeds.items, feeds.transactions, customer_ids, products, batch["batch_id"]
        )
    return incremental.stored_fact(spark, state_root)


# --- synthetic data ------------------------------------------------------------------


def generate_synthetic_store(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate a store the size of the given feeds, write it, and return its manifest.

    Sizes are the given feeds' distinct customer, product and order ids, so the
    generated set grows with them. The manifest (row counts, order date range,
    orphans, constraint violations, integrity score) shows the invariants hold.
    """
    feeds = read_feeds(spark, data_dir)
    per_table = (
        feeds.customers.agg(F.lit("c").alias("t"), F.count_distinct("customer_id").alias("n"))
        .unionByName(feeds.products.agg(F.lit("p").alias("t"), F.count_distinct("product_id").alias("n")))
        .unionByName(feeds.transactions.agg(F.lit("o").alias("t"), F.count_distinct("transaction_id").alias("n")))
    )
    counts = {r["t"]: int(r["n"]) for r in per_table.collect()}
    size = generate.StoreSize(counts["c"], counts["p"], counts["o"])
    store = generate.generate_store(spark, size, seed, price_ranges=generate.category_price_ranges(feeds.products))
    out = new_run_dir(spark, "synthetic_store")
    for name, df in store.by_name().items():
        write_table(df, os.path.join(out, name))
    written = Feeds(*(spark.read.parquet(os.path.join(out, n)) for n in store.by_name()))
    return quality.dataset_manifest(written)


# --- customer behaviour ----------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.cohort_retention(star_of(spark, data_dir))


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.basket_size_profile(star_of(spark, data_dir))


def trailing_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sale day's buyers once, then answer all trailing windows from the summaries."""
    root = os.path.join(new_run_dir(spark, "active_buyers"), "daily")
    active_buyers.add_new_days(star_of(spark, data_dir).fact, root)
    return active_buyers.trailing_active_buyers(active_buyers.daily_buyers(spark, root))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.rfm_scores(star_of(spark, data_dir), DEFAULT_AS_OF)


def predict_next_buyers(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 11, 2), horizon_days: int = 60) -> DataFrame:
    return behaviour.next_buyers(star_of(spark, data_dir), cutoff, horizon_days)


def erase_inactive_customers(spark: SparkSession, data_dir: str, keep_since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Write copies of the tables with customers, without the personal data of inactive ones, and count both."""
    tables = {name: read_feed(spark, data_dir, name) for name in erasure.PERSONAL}
    inactive = _written(spark, erasure.inactive_customers(tables, keep_since), "inactive_customers")
    copies = new_run_dir(spark, "erased")
    for name, table in tables.items():
        write_table(erasure.erase(table, name, inactive), os.path.join(copies, f"{name}.parquet"))
    return erasure.erasure_summary(tables, inactive)


# --- merchandising ---------------------------------------------------------------------


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchandising.products_bought_together(star_of(spark, data_dir))


def stock_reorder_plan(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    products = build_production(read_feeds(spark, data_dir)).products
    return merchandising.stock_reorder_plan(star_of(spark, data_dir), products, as_of)


def category_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 12, 4)) -> DataFrame:
    daily = _written(spark, merchandising.daily_category_units(star_of(spark, data_dir)), "category_units")
    return merchandising.category_demand_forecast(daily, cutoff)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    return monitoring.monthly_revenue_restatement(star_of(spark, data_dir), feeds.transactions, feeds.items)


def price_change_impact(
    spark: SparkSession, data_dir: str, window_days: int = 28,
    first_day: dt.date = dt.date(2023, 1, 1), last_day: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    versions = _product_history(spark, data_dir)
    return merchandising.price_change_impact(
        star_of(spark, data_dir), versions, first_day, last_day, window_days,
        store=lambda changes: _written(spark, changes, "price_changes"),
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchandising.revenue_change_drivers(star_of(spark, data_dir))


def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube that the dashboard's pages filter, and return it."""
    return _written(spark, dashboard.sales_cube(star_of(spark, data_dir)), "sales_cube")
