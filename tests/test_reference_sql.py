"""Each query with reference SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from tillroll import reference_sql
from tillroll.plans import jobs

from .conftest import duck, rows, same_bag

ORDERED = {
    "top_products", "monthly_sales", "spending_segments", "category_performance",
    "payment_distribution", "state_performance", "customer_lifetime_value",
    "product_profitability", "weekday_sales", "discount_impact", "monthly_trend_by_name",
    "revenue_by_product_name", "state_summary", "cohort_retention", "basket_size_profile",
}

STATEMENTS = reference_sql.statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    got = job(spark, sf001)
    expected = duck(sf001).execute(STATEMENTS[name]).fetchall()
    actual = rows(got)
    if name in ORDERED:
        assert actual == expected
    else:
        assert same_bag(actual, expected)
