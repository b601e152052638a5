"""Type-2 dimension history: merging attribute changes into versioned rows.

A dimension version is valid on ``[effective_date, end_date)``; the current
version has no end date. Merging a batch of change records into a stored
dimension replays, per key and in day order, the stored versions and the
changes: a record equal to the version in force (nulls equal) changes nothing,
any other record closes the version in force that day and opens a new one,
and a change on the day a version starts replaces that version. Because the
version in force after any record always carries that record's attributes, a
record opens a version exactly when it differs from the record before it, so
the replay is one ``lag`` over the ordered records of each key.

Bounds: changes are first reduced to one record per key and calendar day (a
grouped aggregation that combines partially, so a key with many changes costs
one row per day and partition before the shuffle). After that a key holds at
most one record per calendar day, so every window partition is bounded by the
calendar, not by the data volume. Merging the same changes twice gives the
same dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.keys import id_key
from tillroll.functions.text import full_name

CUSTOMER_TRACKED = ("first_name", "last_name", "email", "phone", "city", "state", "country", "age_group")
PRODUCT_TRACKED = ("product_name", "category", "sub_category", "price", "cost", "brand")
DEFAULT_START = dt.date(2023, 1, 1)
_FAR_PAST = "0001-01-01"


def daily_changes(
    changes: DataFrame, key: str, tracked: Sequence[str], at: str = "changed_at", with_time: bool = False
) -> DataFrame:
    """One change record per key and calendar day: the latest of that day (exact repeats collapsed).

    ``with_time`` also returns when it took effect, as ``at``.
    """
    latest = F.max(F.struct(F.col(at), *[F.col(c) for c in tracked])).alias("_last")
    return (
        changes.select(key, at, *tracked)
        .distinct()
        .groupBy(key, F.to_date(F.col(at)).alias("day"))
        .agg(latest)
        .select(key, "day", *[F.col(f"_last.{c}").alias(c) for c in ([at] if with_time else []) + list(tracked)])
    )


def _attrs_differ(tracked: Sequence[str], window: Window) -> Column:
    prev = [F.lag(F.col(c)).over(window) for c in tracked]
    first = F.lag(F.lit(1)).over(window).isNull()
    differs = [~F.col(c).eqNullSafe(p) for c, p in zip(tracked, prev)]
    any_diff = differs[0]
    for d in differs[1:]:
        any_diff = any_diff | d
    return first | any_diff


def merge_history(
    versions: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Merge per-day change records into versioned rows.

    ``versions`` holds (key, effective_date, tracked...) rows of the stored
    dimension (end dates are recomputed); ``changes`` holds (key, day,
    tracked...) records, at most one per key and day. Returns
    (key, effective_date, end_date, is_current, tracked...).
    """
    stored = versions.select(key, F.col("effective_date").alias("day"), *tracked, F.lit(0).alias("_src"))
    incoming = changes.select(key, "day", *tracked, F.lit(1).alias("_src"))
    # Moved once: the versions' windows need all days of a key together, too.
    records = stored.unionByName(incoming).repartition(key)
    # A change on a day that already starts a version replaces it.
    per_day = records.groupBy(key, "day").agg(
        F.max(F.struct(F.col("_src"), *[F.col(c) for c in tracked])).alias("_r")
    ).select(key, "day", *[F.col(f"_r.{c}").alias(c) for c in tracked])
    return replay(per_day, key, tracked)


def replay(per_day: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Versions from the records in force, at most one per key and ``day``.

    Returns (key, effective_date, end_date, is_current, tracked...).
    """
    by_day = Window.partitionBy(key).orderBy("day")
    opened = per_day.withColumn("_opens", _attrs_differ(tracked, by_day)).where(F.col("_opens"))
    return opened.select(
        key,
        F.col("day").alias("effective_date"),
        F.lead("day").over(by_day).alias("end_date"),
        *tracked,
    ).withColumn("is_current", F.col("end_date").isNull())


def initial_versions(rows: DataFrame, key: str, tracked: Sequence[str], start: dt.date) -> DataFrame:
    """First versions of accepted rows, all effective from ``start``."""
    return rows.select(key, F.lit(start).cast("date").alias("effective_date"), *tracked)


def customer_dimension_rows(merged: DataFrame) -> DataFrame:
    """Versioned customer rows in dimension shape (phone is tracked but not shown)."""
    return merged.select(
        id_key("customer_id", "CUST", version_date="effective_date").alias("customer_key"),
        "customer_id", "effective_date", "end_date", "is_current",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email", "city", "state", "country", "age_group",
    )


def product_dimension_rows(merged: DataFrame) -> DataFrame:
    """Versioned product rows in dimension shape."""
    return merged.select(
        id_key("product_id", "PROD", version_date="effective_date").alias("product_key"),
        "product_id", "effective_date", "end_date", "is_current", *PRODUCT_TRACKED,
    )


def with_validity_start(history: DataFrame, key: str) -> DataFrame:
    """Add ``valid_from``: the effective date, or the far past for each key's first version.

    A date before every version of a key then still finds that key's first version.
    """
    first = Window.partitionBy(key)
    return history.withColumn(
        "valid_from",
        F.when(
            F.col("effective_date") == F.min("effective_date").over(first), F.lit(_FAR_PAST).cast("date")
        ).otherwise(F.col("effective_date")),
    )


def as_of_join(lines: DataFrame, history: DataFrame, key: str, on_date: str, prefix: str) -> DataFrame:
    """Attach to each line the version of ``key`` valid on ``lines[on_date]``.

    An equi-join on the key with the validity range as a join condition: the
    versions of a key are bounded by the calendar, so each line meets few
    candidates. Exactly one version matches each line whose key has history.
    Pass a stored history that holds ``valid_from`` (:func:`with_validity_start`):
    adaptive execution can then split a hot key's lines over several tasks, which
    it can't while the history is still a window over the same key.
    """
    h = history if "valid_from" in history.columns else with_validity_start(history, key)
    renamed = h.select([F.col(c).alias(f"{prefix}{c}") for c in h.columns])
    cond = (
        (lines[key] == renamed[f"{prefix}{key}"])
        & (renamed[f"{prefix}valid_from"] <= lines[on_date])
        & (renamed[f"{prefix}end_date"].isNull() | (lines[on_date] < renamed[f"{prefix}end_date"]))
    )
    return lines.join(renamed, cond, "left").drop(f"{prefix}{key}", f"{prefix}valid_from")


def append_new_members(stored: DataFrame, candidates: DataFrame, key: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus, for each key absent from them, its earliest candidate.

    Returns ``key``, ``origin`` ('stored' or 'added') and ``columns``. Running
    it again over its own output adds nothing.
    """
    new = candidates.join(stored.select(key), key, "left_anti")
    earliest = (
        new.groupBy(key)
        .agg(F.min(F.struct(F.col(order_by), *[F.col(c) for c in columns])).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])
    )
    return stored.select(key, F.lit("stored").alias("origin"), *columns).unionByName(
        earliest.select(key, F.lit("added").alias("origin"), *columns)
    )


def revenue_by_state_views(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue per state where the customer lived when buying, and where they live now.

    ``lines`` carry ``c_state`` (the sale-time version's state); ``current``
    maps each customer to its current state. Both views are reduced to one row
    per state before they are put side by side.
    """
    at_sale = lines.groupBy(F.col("c_state").alias("state")).agg(F.sum("line_total").alias("revenue_at_sale"))
    per_customer = lines.groupBy("customer_id").agg(F.sum("line_total").alias("revenue"))
    now = (
        per_customer.join(current, "customer_id", "left")
        .groupBy("state")
        .agg(F.sum("revenue").alias("revenue_current"))
    )
    both = at_sale.join(now, at_sale["state"].eqNullSafe(now["state"]), "full_outer").select(
        F.coalesce(at_sale["state"], now["state"]).alias("state"),
        F.coalesce(F.col("revenue_at_sale"), F.lit(0)).cast("decimal(22,2)").alias("revenue_at_sale"),
        F.coalesce(F.col("revenue_current"), F.lit(0)).cast("decimal(22,2)").alias("revenue_current"),
    )
    return both.withColumn(
        "shift", (F.col("revenue_current") - F.col("revenue_at_sale")).cast("decimal(23,2)")
    )
