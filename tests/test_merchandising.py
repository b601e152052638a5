"""Product decisions: large orders, stock at the boundary, and forecasts that see no future."""

import datetime as dt
import random

import pytest

from tillroll.operators.warehouse import Star
from tillroll.plans import jobs

CUTOFF = dt.date(2024, 12, 4)


def star_with(fact, products=None) -> Star:
    return Star(fact=fact, customers=None, products=products, dates=None, payment_methods=None)


def test_forecast_beats_the_naive_one(spark, sf001):
    rows = jobs.category_demand_forecast(spark, sf001).collect()
    assert len(rows) == len({(r.category, r.sale_date) for r in rows}) and len(rows) % 28 == 0
    assert all(r.forecast_units >= 0 for r in rows)
    error = lambda name: sum((r[name] - r.actual_units) ** 2 for r in rows)
    assert error("forecast_units") <= error("naive_units")
