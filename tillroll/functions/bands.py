"""Banding of a value by ascending bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer spending tiers: upper bounds of the first three tiers, then the labels.
SPEND_BOUNDS = (1000, 5000, 10000)
SPEND_LABELS = ("Budget (<$1K)", "Mid-Range ($1K-$5K)", "Premium ($5K-$10K)", "VIP ($10K+)")
# The same tiers as the dashboard extract labels them.
SPEND_EXTRACT_LABELS = ("$0-$999", "$1000-$4999", "$5000-$9999", "$10000+")


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first bound ``value`` is below, else the last label.

    A value equal to a bound falls in the higher band. Null stays null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have exactly one more entry than bounds")
    if list(bounds) != sorted(bounds):
        raise ValueError("bounds must be ascending")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    if expr is None:
        return F.when(value.isNotNull(), last)
    return F.when(value.isNotNull(), expr.otherwise(last))


def band_position(value: Column, labels: Sequence[str]) -> Column:
    """1-based position of a label, for ordering rows in band order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), value)
