"""Customer contact standardisation and keep-first deduplication.

"Keep the first row per key" is written as ``min(struct(order columns, rest))``
in a grouped aggregation rather than a ranked window: the aggregation combines
partially on every partition before the shuffle, so a key shared by a third of
all rows still reaches the reducer as one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import standard_email, standard_phone


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order_by`` (remaining columns break ties)."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order_by) + rest])


def first_customer_per_email(customers: DataFrame) -> DataFrame:
    """Per exact email, the row of the smallest customer_id, then the earliest load."""
    kept = keep_first(customers.where(F.col("email").isNotNull()), ["email"], ["customer_id", "loaded_at"])
    return kept.select(
        "email", "customer_id", "first_name", "last_name", "phone", "registration_date",
        "city", "state", "country", "age_group", "loaded_at",
    )


def standardize_contacts(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, email, phone) with trimmed lower-case email and digits-only phone."""
    return (
        customers.select("customer_id", "email", "phone")
        .distinct()
        .select(
            "customer_id", "email", "phone",
            standard_email(F.col("email")).alias("email_std"),
            standard_phone(F.col("phone")).alias("phone_std"),
        )
    )


def customers_by_standard_email(customers: DataFrame) -> DataFrame:
    """One customer per standardised email: the smallest customer_id, then earliest load.

    ``duplicates`` counts the distinct customer ids sharing the standardised email.
    """
    std = customers.select(
        standard_email(F.col("email")).alias("email_std"),
        "customer_id",
        "loaded_at",
        standard_phone(F.col("phone")).alias("phone_std"),
    ).where(F.col("email_std").isNotNull())
    kept = keep_first(std, ["email_std"], ["customer_id", "loaded_at"])
    sharing = std.groupBy("email_std").agg(F.count_distinct("customer_id").alias("duplicates"))
    return kept.join(sharing, "email_std", "inner").select("email_std", "customer_id", "phone_std", "duplicates")
