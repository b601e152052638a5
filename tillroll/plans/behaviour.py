"""Customer behaviour over the sales fact: retention, baskets, scores and who buys next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import date_from_key
from tillroll.functions.money import exact_ratio
from tillroll.operators.warehouse import Star


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-purchase cohort still buying n months later.

    The fact is first reduced to distinct (customer, month) pairs, at most one
    per customer and calendar month, so a very active account costs a bounded
    number of rows; the cohort of a customer is its earliest such month.
    """
    month_index = (F.col("date_key") / 10000).cast("int") * 12 + ((F.col("date_key") / 100).cast("int") % 100) - 1
    active = star.fact.select("customer_id", month_index.alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    counted = (
        active.join(first, "customer_id", "inner")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        counted.join(sizes, "cohort", "inner")
        .select(
            (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
            (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since_first").cast("int").alias("months_since_first"),
            "active_customers",
            "cohort_size",
            exact_ratio("active_customers", "cohort_size", factor=100, precision=5).alias("retention_pct"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since_first")
    )


def basket_size_profile(star: Star) -> DataFrame:
    """Orders by number of lines, with their share of orders, mean units and mean order value."""
    per_order = star.fact.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("value"),
    )
    per_size = per_order.groupBy(F.col("lines").cast("int").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("_units"),
        F.sum("value").cast(DecimalType(22, 2)).alias("_value"),
    )
    return per_size.select(
        "lines_per_order",
        "orders",
        exact_ratio("orders", "sum(orders) OVER ()", factor=100, precision=5).alias("share_pct"),
        exact_ratio("_units", "orders", precision=16).alias("avg_units"),
        exact_ratio("_value", "orders", num_scale=2, precision=22).alias("avg_order_value"),
    ).orderBy("lines_per_order")


# RFM segments, first match, from recency and frequency scores (1-5, 5 best); otherwise "Regular".
RFM_SEGMENTS = [
    ("Champions", "r_score >= 4 AND f_score >= 4"),
    ("At Risk", "r_score <= 2 AND f_score >= 3"),
    ("Loyal", "f_score >= 4"),
    ("New", "r_score >= 4 AND f_score <= 1"),
    ("Lost", "r_score <= 1"),
]


def rfm_scores(star: Star, as_of, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1-5, with a segment.

    Recency is days from the last purchase to ``as_of``, frequency the number of
    orders and monetary the total spend. Scores come from quintile cut points
    computed by ``percentile_approx`` (a fixed-size sketch per metric in one
    global aggregate), so no sort or window ever spans all customers; higher is
    better (recent, frequent, big spenders score 5).
    """
    per_order = star.fact.groupBy("transaction_id", "customer_id").agg(
        F.max("date_key").alias("date_key"), F.sum("line_total").alias("value")
    )
    last = F.to_date(F.max("date_key").cast("string"), "yyyyMMdd")
    customers = per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), last).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").cast(DecimalType(22, 2)).alias("monetary"),
    )
    cuts = [0.2, 0.4, 0.6, 0.8]
    bounds = customers.agg(
        F.percentile_approx("recency_days", cuts, accuracy).alias("rc"),
        F.percentile_approx("frequency", cuts, accuracy).alias("fc"),
        F.percentile_approx(F.col("monetary").cast("double"), cuts, accuracy).alias("mc"),
    )
    # ``bounds`` is a single row of three fixed-size arrays, so broadcasting it is bounded.
    scored = customers.withColumn("_one", F.lit(1)).join(
        F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")

    def score(col: str, cut: str, higher_is_better: bool) -> F.Column:
        above = sum((F.col(col) > F.col(cut)[i]).cast("int") for i in range(4))
        return (above + 1) if higher_is_better else (5 - above)

    scored = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("recency_days", "rc", False).alias("r_score"),
        score("frequency", "fc", True).alias("f_score"),
        F.expr("1 + " + " + ".join(f"CAST(CAST(monetary AS DOUBLE) > mc[{i}] AS INT)" for i in range(4))).alias("m_score"),
    )
    segment = None
    for name, rule in RFM_SEGMENTS:
        cond = F.expr(rule)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    return scored.withColumn("rfm_segment", segment.otherwise(F.lit("Regular")))


#: Periods before the cutoff that buying rates are learned from.
LEARNED_PERIODS = 4
#: Customers' worth of weight that a group's rate gives to the wider group around it.
PRIOR_WEIGHT = 10


def next_buyers(star: Star, cutoff: dt.date, horizon_days: int = 60) -> DataFrame:
    """The chance that each customer buys in the ``horizon_days`` days from ``cutoff``, and whether they did.

    Customers are grouped by their buying days in the year before and by the days since the last one,
    both in doubling steps. A group's chance is the share of it that bought in earlier periods of
    the same length, all before ``cutoff``; small groups lean on those with as many buying days.
    Shares are formed from counts, so the same sales give the same chances.
    """
    days = star.fact.select("customer_id", date_from_key(F.col("date_key")).alias("day")).distinct()
    day = F.col("day")

    def as_of(start: dt.date):
        """A customer's record as it stood on ``start``."""
        since, end = F.lit(start - dt.timedelta(days=365)), F.lit(start + dt.timedelta(days=horizon_days))
        begin = F.lit(start)
        return F.struct(
            begin.alias("start"),
            F.count_if((day < begin) & (day >= since)).alias("buying_days"),
            F.datediff(begin, F.max(F.when(day < begin, day))).alias("days_since"),
            (F.count_if((day >= begin) & (day < end)) > 0).alias("bought"),
        )

    starts = [cutoff - dt.timedelta(days=k * horizon_days) for k in range(LEARNED_PERIODS + 1)]
    records = (
        days.groupBy("customer_id")
        .agg(F.array(*map(as_of, starts)).alias("records"))
        .select("customer_id", F.inline("records"))
        .where("days_since IS NOT NULL")
        .withColumn("activity", F.floor(2 * F.log2(F.col("buying_days") + 1)))
        .withColumn("pause", F.floor(F.log2(F.col("days_since") / 15 + 1)))
    )
    learned = records.where(F.col("start") < F.lit(cutoff))
    counts = [F.count("*").alias("n"), F.count_if("bought").alias("buyers")]

    def rate(prior):
        return (F.col("buyers") + PRIOR_WEIGHT * prior) / (F.col("n") + PRIOR_WEIGHT)

    by_group = learned.groupBy("activity", "pause").agg(*counts)
    by_activity = by_group.groupBy("activity").agg(F.sum("n").alias("n"), F.sum("buyers").alias("buyers"))
    overall = by_activity.agg((F.sum("buyers") / F.sum("n")).alias("overall"))  # one row
    activity_rates = by_activity.join(F.broadcast(overall)).select("activity", rate(F.col("overall")).alias("activity_rate"))
    group_rates = by_group.join(activity_rates, "activity").select("activity", "pause", rate(F.col("activity_rate")).alias("group_rate"))
    return (
        records.where(F.col("start") == F.lit(cutoff))
        .join(group_rates, ["activity", "pause"], "left")
        .join(activity_rates, "activity", "left")
        .join(F.broadcast(overall))
        .select("customer_id", F.coalesce("group_rate", "activity_rate", "overall", F.lit(0.5)).alias("probability"), "bought")
    )
