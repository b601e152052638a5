"""Generated stores: exact sizes, resolvable references, consistent totals, repeatable draws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.generate import StoreSize, category_price_ranges, generate_products, generate_store
from tillroll.sources.feeds import read_feed


def test_generated_store_scores_100_with_exact_sizes(spark):
    store = generate_store(spark, StoreSize(customers=150, products=40, transactions=600), seed=7)
    assert store.customers.count() == 150
    assert store.products.count() == 40
    assert store.transactions.count() == 600
    lines = store.items.count()
    assert 600 <= lines <= 3000
    score = quality.quality_score(store).first()
    assert (score["total_issues"], score["grade"]) == (0, "A")
    integrity = quality.integrity_summary(store).first()
    assert (integrity["orphan_records"], integrity["constraint_violations"], integrity["integrity_score"]) == (0, 0, 100.0)
    assert store.products.where(F.col("price") <= F.col("cost")).count() == 0
    assert store.customers.select("email").distinct().count() == 150


def test_generation_is_repeatable_and_seeded(spark):
    size = StoreSize(customers=50, products=12, transactions=100)
    a = generate_store(spark, size, seed=1).items
    b = generate_store(spark, size, seed=1).items.repartition(7)
    c = generate_store(spark, size, seed=2).items
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_prices_stay_in_the_range_of_their_category(spark, sf0001):
    ranges = category_price_ranges(read_feed(spark, sf0001, "shop_products"))
    assert len(ranges) == 6 and len(set(ranges.values())) > 1
    prices = generate_products(spark, 2000, 3, ranges).groupBy("category").agg(F.min("price"), F.max("price")).collect()
    for category, low, high in prices:
        assert ranges[category][0] - 0.01 <= float(low) < float(high) <= ranges[category][1] + 0.01
