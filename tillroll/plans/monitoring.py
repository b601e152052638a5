"""Operational checks: load lateness, revenue reconciliation and revenue anomalies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import date_from_key
from tillroll.functions.money import exact_ratio
from tillroll.operators import aggregates
from tillroll.operators.cleanse import passes_row_rules
from tillroll.operators.contacts import keep_first
from tillroll.operators.warehouse import Star
from tillroll.plans import dashboard, reports

LATENESS_BANDS = ["0", "1", "2-7", "8-30", "31+", "negative", "unknown"]


def lateness_band(days: F.Column) -> F.Column:
    """Band of a lateness in whole days; null is 'unknown'."""
    return (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "negative")
        .when(days == 0, "0")
        .when(days == 1, "1")
        .when(days <= 7, "2-7")
        .when(days <= 30, "8-30")
        .otherwise("31+")
    )


def load_lateness_profile(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """How many days after the sale date headers and lines were loaded, in bands.

    A line is dated by the first-loaded header of its order; lines without such
    a header, or whose header has no date, are 'unknown'. Every row counts.
    """
    header_late = F.datediff(F.to_date("loaded_at"), F.col("transaction_date"))
    headers = transactions.select(lateness_band(header_late).alias("lateness_band"))
    first_headers = keep_first(
        transactions.select("transaction_id", "loaded_at", "transaction_date").where(
            F.col("transaction_id").isNotNull()
        ),
        ["transaction_id"],
        ["loaded_at"],
    ).select("transaction_id", F.col("transaction_date").alias("sale_date"))
    line_late = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    lines = items.select("transaction_id", "loaded_at").join(first_headers, "transaction_id", "left").select(
        lateness_band(line_late).alias("lateness_band")
    )
    parts = []
    for name, df in (("shop_transactions", headers), ("shop_transaction_items", lines)):
        counted = df.groupBy("lateness_band").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                "lateness_band",
                "row_count",
                exact_ratio("row_count", "sum(row_count) OVER ()", factor=100, precision=5).alias("share_pct"),
            )
        )
    return parts[0].unionByName(parts[1])


# Revenue column of each source that must account for the fact's revenue.
REVENUE_SOURCES: list[tuple[str, Callable[[Star], DataFrame], str]] = [
    ("monthly_sales", reports.monthly_sales, "total_revenue"),
    ("spending_segments", reports.spending_segments, "segment_revenue"),
    ("category_performance", reports.category_performance, "category_revenue"),
    ("payment_distribution", reports.payment_distribution, "total_revenue"),
    ("state_performance", reports.state_performance, "state_revenue"),
    ("weekday_sales", reports.weekday_sales, "total_day_revenue"),
    ("discount_impact", reports.discount_impact, "total_revenue"),
    ("agg_daily_sales", aggregates.agg_daily_sales, "total_revenue"),
    ("agg_product_performance", aggregates.agg_product_performance, "total_revenue"),
    ("agg_customer_metrics", aggregates.agg_customer_metrics, "total_spent"),
    ("executive_kpis", lambda s: dashboard.executive_kpis(dashboard.monthly_extract(s)), "total_revenue"),
]


def report_revenue_reconciliation(star: Star) -> DataFrame:
    """Per report and aggregate: its total revenue against the fact's, and whether they agree.

    Pass a stored star (see :func:`tillroll.plans.pipeline.stored_star`) so the
    eleven sources share one computation of the fact.
    """
    parts = [
        star.fact.agg(F.sum("line_total").cast(DecimalType(24, 2)).alias("report_revenue")).select(
            F.lit(None).cast("string").alias("source"), "report_revenue"
        )
    ]
    parts += [
        build(star).agg(F.sum(column).cast(DecimalType(24, 2)).alias("report_revenue")).select(
            F.lit(name).alias("source"), "report_revenue"
        )
        for name, build, column in REVENUE_SOURCES
    ]
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p)
    # The fact's total is the one row without a source; a window over these
    # twelve rows puts it beside every source.
    fact_total = F.max(F.when(F.col("source").isNull(), F.col("report_revenue"))).over(Window.partitionBy())
    joined = totals.withColumn("fact_revenue", fact_total.cast(DecimalType(22, 2))).where(
        F.col("source").isNotNull()
    )
    diff = (F.coalesce(F.col("report_revenue"), F.lit(0)) - F.coalesce(F.col("fact_revenue"), F.lit(0))).cast(
        DecimalType(24, 2)
    )
    return joined.select(
        "source", "report_revenue", "fact_revenue",
        diff.alias("difference"),
        (diff == 0).alias("agrees"),
    )


def daily_sales_signals(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and orders per sale date from the first delivery of each line and header."""
    first_lines = keep_first(
        items.select("item_id", "loaded_at", "transaction_id", "line_total").where(F.col("item_id").isNotNull()),
        ["item_id"],
        ["loaded_at"],
    ).where(F.col("line_total").isNotNull())
    first_headers = keep_first(
        transactions.select("transaction_id", "loaded_at", "transaction_date").where(
            F.col("transaction_id").isNotNull()
        ),
        ["transaction_id"],
        ["loaded_at"],
    ).where(F.col("transaction_date").isNotNull())
    per_order = first_lines.groupBy("transaction_id").agg(F.sum("line_total").alias("revenue"))
    return (
        per_order.join(first_headers.select("transaction_id", "transaction_date"), "transaction_id", "inner")
        .groupBy(F.col("transaction_date").alias("sale_date"))
        .agg(F.sum("revenue").cast(DecimalType(22, 2)).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def revenue_anomaly_days(
    transactions: DataFrame,
    items: DataFrame,
    lookback_days: int = 28,
    threshold: float = 3.0,
    min_history: int = 14,
) -> DataFrame:
    """Flag sale days whose revenue or order count is far from the trailing baseline.

    The baseline of a day is the mean and standard deviation of the previous
    ``lookback_days`` calendar days that had sales (the day itself excluded).
    A day is flagged when ``|z| > threshold`` for revenue or orders and at
    least ``min_history`` earlier days form the baseline. The window runs over
    one row per sale day, so its size is bounded by the calendar.
    """
    daily = daily_sales_signals(transactions, items)
    day_number = F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_number).rangeBetween(-lookback_days, -1)
    rev = F.col("revenue").cast("double")
    orders = F.col("orders").cast("double")
    out = daily.select(
        "sale_date", "revenue", "orders",
        F.avg(rev).over(trailing).alias("baseline_revenue"),
        F.stddev_samp(rev).over(trailing).alias("_sd_rev"),
        F.avg(orders).over(trailing).alias("baseline_orders"),
        F.stddev_samp(orders).over(trailing).alias("_sd_orders"),
        F.count(F.lit(1)).over(trailing).alias("history_days"),
    )
    z_rev = F.when(F.col("_sd_rev") > 0, (rev - F.col("baseline_revenue")) / F.col("_sd_rev"))
    z_orders = F.when(F.col("_sd_orders") > 0, (orders - F.col("baseline_orders")) / F.col("_sd_orders"))
    flagged = (F.col("history_days") >= min_history) & (
        (F.abs(z_rev) > threshold) | (F.abs(z_orders) > threshold)
    )
    return out.select(
        "sale_date", "revenue", "orders", "baseline_revenue", "baseline_orders", "history_days",
        z_rev.alias("revenue_z"), z_orders.alias("orders_z"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    ).orderBy("sale_date")


def monthly_revenue_restatement(star: Star, transactions: DataFrame, items: DataFrame) -> DataFrame:
    """How each sale month's revenue grew by the month in which its lines arrived.

    A line has arrived once both its own row and its order's header are loaded, each for the
    first time as accepted; repeated deliveries change nothing. The last row of each sale month
    has a ``final_pct`` of 100.
    """

    def first_loads(name: str, rows: DataFrame, key: str) -> DataFrame:
        # accepted ids have one distinct row that passes the rules
        return rows.where(passes_row_rules(name)).groupBy(key).agg(F.min("loaded_at").alias(f"{key}_loaded_at"))

    lines = (
        star.fact.select("item_id", "transaction_id", "date_key", "line_total")
        .join(first_loads("shop_transaction_items", items, "item_id"), "item_id")
        .join(first_loads("shop_transactions", transactions, "transaction_id"), "transaction_id")
    )
    added = lines.groupBy(
        F.trunc(date_from_key(F.col("date_key")), "month").alias("sale_month"),
        F.trunc(F.greatest("item_id_loaded_at", "transaction_id_loaded_at").cast("date"), "month").alias("arrival_month"),
    ).agg(F.count("*").alias("lines_added"), F.sum("line_total").cast("decimal(22,2)").alias("revenue_added"))
    month = Window.partitionBy("sale_month")
    growing = added.select(
        "*",
        F.sum("revenue_added").over(month.orderBy("arrival_month")).cast("decimal(32,2)").alias("revenue_to_date"),
        F.sum("revenue_added").over(month).cast("decimal(32,2)").alias("revenue"),
    )
    final_pct = exact_ratio("revenue_to_date", "revenue", num_scale=2, den_scale=2, factor=100, precision=5)
    return growing.withColumn("final_pct", final_pct).drop("revenue")
