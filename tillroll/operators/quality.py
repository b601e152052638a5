"""Data-quality checks over staged (uncleaned) feeds, and the score built on them.

Five check families, each counted over every staged row (repeats each time):

* completeness - null cells in the required source columns;
* uniqueness - key values held by two or more rows (nulls form one value);
* validity - prices, costs, quantities and discounts out of range (nulls skipped);
* consistency - line totals that differ from the recomputed total (nulls skipped);
* referential integrity - orders and lines pointing to a missing parent (a null
  reference is missing).

Plan shape: the completeness, validity and consistency counts of a table come
from one aggregate over one scan of it. Uniqueness and reference checks first
reduce the child to (key, rows) with a partial aggregation, so a hot key is one
row before any shuffle, and only then anti-join the parent keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import hours_between, ntz_literal
from tillroll.functions.money import exact_ratio, line_total
from tillroll.operators.cleanse import REFERENCES
from tillroll.schemas import PRIMARY_KEYS
from tillroll.sources.feeds import Feeds

# Required source columns whose null cells count against completeness.
REQUIRED_COLUMNS = {
    "shop_customers": ("customer_id", "email", "first_name", "last_name"),
    "shop_products": ("product_id", "product_name", "price", "cost"),
    "shop_transactions": ("transaction_id", "customer_id", "transaction_date"),
    "shop_transaction_items": ("item_id", "transaction_id", "product_id", "quantity", "line_total"),
}

# Range rules: (rule, table, predicate of a violating row; a null never violates).
RANGE_RULES = [
    ("negative_price", "shop_products", lambda: F.col("price") <= 0),
    ("negative_cost", "shop_products", lambda: F.col("cost") <= 0),
    ("invalid_quantity", "shop_transaction_items", lambda: F.col("quantity") <= 0),
    (
        "invalid_discount",
        "shop_transaction_items",
        lambda: (F.col("discount_percentage") < 0) | (F.col("discount_percentage") > 100),
    ),
]

ORPHAN_RULES = {
    ("shop_transactions", "customer_id"): "invalid_customer_in_transactions",
    ("shop_transaction_items", "transaction_id"): "invalid_transaction_in_items",
    ("shop_transaction_items", "product_id"): "invalid_product_in_items",
}

DIMENSIONS = ["completeness", "uniqueness", "validity", "consistency", "referential_integrity"]

# Default weight of each quality dimension in the weighted score.
DEFAULT_WEIGHTS = {
    "completeness": 1.0,
    "uniqueness": 2.0,
    "validity": 1.0,
    "consistency": 1.5,
    "referential_integrity": 2.0,
}

# Grade bounds on the unrounded score: (lowest score, grade), best first.
GRADES = [(95, "A"), (85, "B"), (75, "C"), (60, "D")]



def line_total_mismatch(tolerance: float = 0) -> Column:
    """A line whose stored total differs from the recomputed one by more than ``tolerance``.

    Null (not counted) when any of the four operands is null.
    """
    expected = line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percentage"))
    return F.abs(F.col("line_total") - expected) > F.lit(tolerance).cast(DecimalType(24, 8))


def _table_profile(name: str, df: DataFrame, tolerance: float) -> DataFrame:
    """Row count plus completeness, validity and consistency counts of one table, in one aggregate.

    Long form (dimension, table_name, rule, violations); the row count is the
    row with dimension ``rows``. Every use builds this same aggregate, so one
    query computing several of them scans each table once.
    """
    measures: list[tuple[str, str, Column]] = [("rows", "rows", F.count(F.lit(1)))]
    measures += [
        ("completeness", column, F.count_if(F.col(column).isNull())) for column in REQUIRED_COLUMNS[name]
    ]
    measures += [("validity", rule, F.count_if(pred())) for rule, table, pred in RANGE_RULES if table == name]
    if name == "shop_transaction_items":
        measures.append(("consistency", "line_total_mismatch", F.count_if(line_total_mismatch(tolerance))))
    one_row = df.agg(*[m[2].alias(f"m{i}") for i, m in enumerate(measures)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(dim).alias("dimension"),
                    F.lit(name).alias("table_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"m{i}").cast("bigint").alias("violations"),
                )
                for i, (dim, rule, _) in enumerate(measures)
            ]
        )
    )
    return one_row.select(stacked)


def all_counts(feeds: Feeds, tolerance: float = 0) -> DataFrame:
    """Rows of each table (dimension ``rows``) and all check results, in long form.

    Store them where several reports follow: those that take ``counts`` don't read the feeds then.
    """
    profiles = [_table_profile(name, df, tolerance) for name, df in feeds.by_name().items()]
    return reduce(DataFrame.unionByName, profiles + [duplicate_keys(feeds), orphans(feeds)])


def _rows_and_issues(feeds: Feeds, counts: DataFrame | None, tolerance: float = 0) -> tuple[DataFrame, DataFrame]:
    """:func:`row_counts` and :func:`check_results`, from the stored ``counts`` if given."""
    if counts is None:
        return row_counts(feeds), check_results(feeds, tolerance)
    is_rows = F.col("dimension") == "rows"
    return counts.where(is_rows).select("table_name", F.col("violations").alias("rows")), counts.where(~is_rows)


def _scan_counts(name: str, df: DataFrame, tolerance: float) -> DataFrame:
    """Completeness, validity and consistency counts of one table."""
    return _table_profile(name, df, tolerance).where(F.col("dimension") != "rows")


def duplicate_keys(feeds: Feeds) -> DataFrame:
    """Per table, the number of key values held by two or more rows (nulls one value)."""
    parts = []
    for name, df in feeds.by_name().items():
        key = PRIMARY_KEYS[name]
        parts.append(
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("violations"))
            .select(
                F.lit("uniqueness").alias("dimension"),
                F.lit(name).alias("table_name"),
                F.lit(key).alias("rule"),
                F.col("violations").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphans(feeds: Feeds) -> DataFrame:
    """Rows whose reference matches no staged parent id (a null reference included)."""
    staged = feeds.by_name()
    parts = []
    for child, refs in REFERENCES.items():
        for column, parent, parent_key in refs:
            per_value = staged[child].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            parent_ids = staged[parent].select(F.col(parent_key).alias(column)).distinct()
            missing = per_value.join(parent_ids, column, "left_anti")
            parts.append(
                missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                    F.lit("referential_integrity").alias("dimension"),
                    F.lit(child).alias("table_name"),
                    F.lit(ORPHAN_RULES[(child, column)]).alias("rule"),
                    "violations",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_results(feeds: Feeds, tolerance: float = 0) -> DataFrame:
    """All five check families in long form: dimension, table_name, rule, violations."""
    scans = [_scan_counts(name, df, tolerance) for name, df in feeds.by_name().items()]
    return reduce(DataFrame.unionByName, scans + [duplicate_keys(feeds), orphans(feeds)])


def row_counts(feeds: Feeds, tolerance: float = 0) -> DataFrame:
    """Rows of each staged table: table_name, rows (from the same aggregate as the checks)."""
    parts = [
        _table_profile(name, df, tolerance).where(F.col("dimension") == "rows").select(
            "table_name", F.col("violations").alias("rows")
        )
        for name, df in feeds.by_name().items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Per-family reports
# ---------------------------------------------------------------------------


def null_cell_counts(feeds: Feeds) -> DataFrame:
    parts = [_scan_counts(n, df, 0) for n, df in feeds.by_name().items()]
    return (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("dimension") == "completeness")
        .select("table_name", F.col("rule").alias("column_name"), F.col("violations").alias("null_cells"))
    )


def duplicate_key_counts(feeds: Feeds) -> DataFrame:
    return duplicate_keys(feeds).select(
        "table_name", F.col("rule").alias("key_column"), F.col("violations").alias("duplicate_keys")
    )


def range_violation_counts(feeds: Feeds) -> DataFrame:
    parts = [_scan_counts(n, feeds.by_name()[n], 0) for n in ("shop_products", "shop_transaction_items")]
    return (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("dimension") == "validity")
        .select("table_name", "rule", "violations")
    )


def line_total_mismatch_counts(items: DataFrame, tolerance: float = 0) -> DataFrame:
    return items.agg(F.count_if(line_total_mismatch(tolerance)).cast("bigint").alias("violations")).select(
        F.lit("shop_transaction_items").alias("table_name"), F.lit("line_total_mismatch").alias("rule"), "violations"
    )


def orphan_counts(feeds: Feeds) -> DataFrame:
    return orphans(feeds).select("table_name", "rule", "violations")


def completeness_pct(feeds: Feeds) -> DataFrame:
    """Non-null cells among all cells of each table, every column and row counted."""
    parts = []
    for name, df in feeds.by_name().items():
        ncols = len(df.columns)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in df.columns]).alias("non_null_cells"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                (F.col("rows") * ncols).cast("bigint").alias("cells"),
                F.col("non_null_cells").cast("bigint").alias("non_null_cells"),
            ).withColumn(
                "completeness_pct",
                exact_ratio("non_null_cells", "cells", factor=100, precision=5),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Surplus rows repeating another row exactly (nulls equal), per table."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def format_violation_counts(feeds: Feeds, id_length: int = 14) -> DataFrame:
    """Ids and emails that break the expected text formats; nulls are not counted."""
    cust = feeds.customers.agg(
        F.count_if(F.col("email").isNotNull() & ~F.col("email").contains("@")).alias("email_missing_at"),
        F.count_if(~F.col("customer_id").startswith("CUST")).alias("customer_id_prefix"),
        F.count_if(F.length("customer_id") != id_length).alias("customer_id_length"),
    )
    prefix_rules = [
        ("shop_products", feeds.products, "product_id", "PROD", "product_id_prefix"),
        ("shop_transactions", feeds.transactions, "transaction_id", "TXN", "transaction_id_prefix"),
        ("shop_transaction_items", feeds.items, "item_id", "ITEM", "item_id_prefix"),
    ]
    parts = [
        cust.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("shop_customers").alias("table_name"),
                            F.lit(r).alias("rule"),
                            F.col(r).cast("bigint").alias("violations"),
                        )
                        for r in ("email_missing_at", "customer_id_prefix", "customer_id_length")
                    ]
                )
            )
        )
    ]
    for table, df, column, prefix, rule in prefix_rules:
        parts.append(
            df.agg(F.count_if(~F.col(column).startswith(prefix)).cast("bigint").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def non_positive_margin_products(products: DataFrame) -> DataFrame:
    """Distinct catalogue rows whose price does not exceed their cost."""
    return (
        products.where(F.col("price").isNotNull() & F.col("cost").isNotNull() & (F.col("price") <= F.col("cost")))
        .select("product_id", "price", "cost")
        .distinct()
        .withColumn("margin", F.col("price") - F.col("cost"))
    )


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------


def _grade_exact(issues: Column, rows: Column) -> Column:
    """Grade of ``s = 100 - 100 * issues / rows`` compared without rounding (integer test)."""
    expr = F.when(issues == 0, F.lit("A"))
    for bound, grade in GRADES:
        expr = expr.when((F.lit(100) * (rows - issues)) >= F.lit(bound) * rows, F.lit(grade))
    return expr.otherwise(F.lit("F"))


def _score_exact(issues: Column, rows: Column) -> Column:
    """``max(0, 100 - 100 * issues / rows)`` rounded half up to 2 places (100 with no issues)."""
    raw = exact_ratio(rows - issues, rows, factor=100, precision=5)
    clipped = F.when(rows - issues <= 0, F.lit(0)).otherwise(raw)
    return F.when(issues == 0, F.lit(100)).otherwise(clipped).cast(DecimalType(5, 2))


def _totals(feeds: Feeds, tolerance: float = 0, counts: DataFrame | None = None) -> DataFrame:
    """One row: total_issues and total_rows."""
    rows, issues = _rows_and_issues(feeds, counts, tolerance)
    issues = issues.agg(F.sum("violations").cast("bigint").alias("total_issues"))
    return _one_row_join(issues, rows.agg(F.sum("rows").cast("bigint").alias("total_rows")))


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two one-row DataFrames (joined on a constant key)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def quality_score(feeds: Feeds, counts: DataFrame | None = None) -> DataFrame:
    """Unweighted 0-100 score of all issues per staged row, with its letter grade."""
    t = _totals(feeds, counts=counts)
    return t.select(
        "total_issues",
        "total_rows",
        _score_exact(F.col("total_issues"), F.col("total_rows")).alias("quality_score"),
        _grade_exact(F.col("total_issues"), F.col("total_rows")).alias("grade"),
    )


def data_quality_report(feeds: Feeds, counts: DataFrame | None = None) -> DataFrame:
    """One row per dimension: status, issues, and the overall score and grade.

    The check families are computed once; the overall score is derived from
    the five per-dimension rows with a window over those rows only.
    """
    rows, issues = _rows_and_issues(feeds, counts)
    per_dim = issues.groupBy("dimension").agg(F.sum("violations").cast("bigint").alias("issues"))
    rows = rows.agg(F.sum("rows").cast("bigint").alias("total_rows"))
    both = _one_row_join(per_dim, rows).withColumn(
        "total_issues", F.sum("issues").over(Window.partitionBy()).cast("bigint")
    )
    issues, total = F.col("total_issues"), F.col("total_rows")
    return both.select(
        "dimension",
        F.when(F.col("issues") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "issues",
        _score_exact(issues, total).alias("quality_score"),
        _grade_exact(issues, total).alias("grade"),
    ).orderBy(dimension_order())


def dimension_order() -> Column:
    """Sort key putting dimensions in their report order."""
    return F.array_position(F.array(*[F.lit(d) for d in DIMENSIONS]), F.col("dimension"))


def weighted_quality_score(feeds: Feeds, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Score with a weight per dimension (a missing dimension weighs 1)."""
    w = dict(DEFAULT_WEIGHTS if weights is None else weights)
    weight_of = F.create_map(*[x for d in DIMENSIONS for x in (F.lit(d), F.lit(float(w.get(d, 1.0))))])
    weighted = check_results(feeds).agg(
        F.coalesce(F.sum(F.col("violations") * weight_of[F.col("dimension")]), F.lit(0.0)).alias("weighted_issues")
    )
    rows = row_counts(feeds).agg(F.sum("rows").cast("bigint").alias("total_rows"))
    both = _one_row_join(weighted, rows)
    s = F.when(F.col("weighted_issues") == 0, F.lit(100.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * F.col("weighted_issues") / F.col("total_rows"))
    )
    grade = F.when(s >= 95, "A").when(s >= 85, "B").when(s >= 75, "C").when(s >= 60, "D").otherwise("F")
    return both.select(
        F.col("weighted_issues").cast("double"),
        "total_rows",
        F.round(s.cast(DecimalType(38, 18)), 2).cast(DecimalType(5, 2)).alias("weighted_score"),
        grade.alias("grade"),
    )


def checked_completeness(feeds: Feeds, counts: DataFrame | None = None) -> DataFrame:
    """One row: completeness over the required columns only, rounded half up to 2 places."""
    rows, issues = _rows_and_issues(feeds, counts)
    nulls = issues.where(F.col("dimension") == "completeness").agg(F.sum("violations").cast("bigint").alias("nulls"))
    columns = F.create_map(*[F.lit(x) for name, cols in REQUIRED_COLUMNS.items() for x in (name, len(cols))])
    cells = rows.agg(F.sum(F.col("rows") * columns[F.col("table_name")]).cast("bigint").alias("cells"))
    return _one_row_join(nulls, cells).select(
        exact_ratio("cells - nulls", "cells", factor=100, precision=5).alias("completeness")
    )


def quality_gate_status(
    feeds: Feeds,
    pass_threshold: float = 95,
    warning_below: float = 90,
    critical_below: float = 80,
    counts: DataFrame | None = None,
) -> DataFrame:
    """PASS when both score and completeness reach the threshold; alert level from the score."""
    both = _one_row_join(quality_score(feeds, counts).select("quality_score"), checked_completeness(feeds, counts))
    q, c = F.col("quality_score"), F.col("completeness")
    return both.select(
        q.alias("quality_score"),
        c.cast(DecimalType(5, 2)).alias("completeness"),
        F.when((q >= pass_threshold) & (c >= pass_threshold), "PASS").otherwise("FAIL").alias("gate"),
        F.when(q < critical_below, "CRITICAL").when(q < warning_below, "WARNING").otherwise("NONE").alias("alert"),
    )


def integrity_summary(feeds: Feeds) -> DataFrame:
    """Orphans, constraint violations and the unrounded integrity score of a delivered set.

    Unlike the consistency check, a line with a null operand counts as a mismatch.
    """
    orphan_total = orphans(feeds).agg(F.sum("violations").cast("bigint").alias("orphan_records"))
    mismatch = F.coalesce(line_total_mismatch(0), F.lit(True))
    line_bad = feeds.items.agg(F.count_if(mismatch).alias("v"))
    price_bad = feeds.products.agg(F.count_if(F.col("price") <= 0).alias("v"))
    violations = line_bad.unionByName(price_bad).agg(F.sum("v").cast("bigint").alias("constraint_violations"))
    rows = row_counts(feeds).agg(F.sum("rows").cast("bigint").alias("total_records"))
    both = _one_row_join(_one_row_join(orphan_total, violations), rows)
    bad = F.col("orphan_records") + F.col("constraint_violations")
    score = F.when(bad == 0, F.lit(100.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * bad / F.col("total_records"))
    )
    return both.select("orphan_records", "constraint_violations", "total_records", score.alias("integrity_score"))


def dataset_manifest(feeds: Feeds) -> DataFrame:
    """Rows per table and in total, the observed order date range and integrity results."""
    counts = {
        alias: df.agg(F.count(F.lit(1)).alias(alias))
        for alias, df in (
            ("customers", feeds.customers),
            ("products", feeds.products),
            ("transactions", feeds.transactions),
            ("items", feeds.items),
        )
    }
    dates = feeds.transactions.agg(
        F.min("transaction_date").alias("first_order_date"), F.max("transaction_date").alias("last_order_date")
    )
    out = reduce(_one_row_join, list(counts.values()) + [dates, integrity_summary(feeds)])
    return out.select(
        "customers", "products", "transactions", "items",
        (F.col("customers") + F.col("products") + F.col("transactions") + F.col("items")).alias("total_records"),
        "first_order_date", "last_order_date", "orphan_records", "constraint_violations", "integrity_score",
    )


def table_freshness(feeds: Feeds, as_of: dt.datetime = dt.datetime(2025, 1, 1), max_age_hours: float = 25) -> DataFrame:
    """Feeds whose newest visible load is older than ``max_age_hours`` before ``as_of``."""
    at = ntz_literal(as_of)
    parts = []
    for name, df in feeds.by_name().items():
        newest = df.where(F.col("loaded_at") <= at).agg(F.max("loaded_at").alias("newest_load"))
        age = hours_between(F.col("newest_load"), at)
        parts.append(
            newest.select(
                F.lit(name).alias("table_name"),
                "newest_load",
                age.cast("double").alias("age_hours"),
                (F.col("newest_load").isNull() | (age > max_age_hours)).alias("is_stale"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
