"""Erasing the personal data of customers who have been inactive for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleanse import ROW_RULES

#: Per table with customers: the date that shows them active, and the columns with personal data.
CONTACT = ("first_name", "last_name", "email", "phone")
PERSONAL = {
    "shop_customers": ("registration_date", CONTACT),
    "shop_transactions": ("transaction_date", ("shipping_address",)),
    "customer_changes_feed": ("changed_at", CONTACT),
    "customer_changes_feed_2": ("changed_at", CONTACT),
}


def inactive_customers(tables: dict[str, DataFrame], keep_since: dt.date) -> DataFrame:
    """Ids of customers without any date on or after ``keep_since`` in the tables of :data:`PERSONAL`."""
    seen = None
    for name, (date, _) in PERSONAL.items():
        dates = tables[name].select("customer_id", F.col(date).cast("date").alias("active_on"))
        seen = dates if seen is None else seen.unionByName(dates)
    last = seen.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("active_on").alias("last"))
    return last.where(F.col("last").isNull() | (F.col("last") < F.lit(keep_since))).select("customer_id")


def _erased(name: str) -> Column:
    """What stands for a personal value.

    Emails must stay unique, or cleansing would reject their customers. A value too long for the
    production tables stays too long, so that its row doesn't come to compete with an accepted one.
    """
    rules = ROW_RULES["shop_transactions" if name == "shipping_address" else "shop_customers"]
    limit = rules.lengths[name]
    value = F.concat(F.lit("erased-"), F.col("customer_id"), F.lit("@erased.invalid")) if name == "email" else F.lit("erased")
    return F.when(F.length(name) > limit, F.lit("x" * (limit + 1))).otherwise(value)


def erase(table: DataFrame, name: str, inactive: DataFrame) -> DataFrame:
    """``table`` with each non-null personal value of ``inactive`` customers replaced; all else stays."""
    _, personal = PERSONAL[name]
    marked = _marked(table, inactive)
    columns = [
        F.when(F.col("inactive") & F.col(c).isNotNull(), _erased(c)).otherwise(F.col(c)).alias(c) if c in personal else F.col(c)
        for c in table.columns
    ]
    return marked.select(*columns)


def erasure_summary(tables: dict[str, DataFrame], inactive: DataFrame) -> DataFrame:
    """Rows, rows of inactive customers and values to erase, per table."""
    out = None
    for name, (_, personal) in PERSONAL.items():
        values = sum(F.col(c).isNotNull().cast("long") for c in personal)
        counts = _marked(tables[name], inactive).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if("inactive").alias("rows_inactive"),
            F.coalesce(F.sum(F.when(F.col("inactive"), values)), F.lit(0)).alias("values_erased"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def _marked(table: DataFrame, inactive: DataFrame) -> DataFrame:
    marks = inactive.select("customer_id", F.lit(True).alias("inactive"))
    return table.join(marks, "customer_id", "left").withColumn("inactive", F.coalesce("inactive", F.lit(False)))
