"""Sinks, staging and incremental loads: exact round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleanse import build_production
from tillroll.plans import incremental, jobs, pipeline
from tillroll.schemas import SHOP_CUSTOMERS, SHOP_TRANSACTION_ITEMS, SHOP_TRANSACTIONS
from tillroll.sources.feeds import read_feeds
from tillroll.sources.sinks import read_csv, write_csv
from tillroll.streaming.deliveries import MATCHED_SCHEMA, DeliveryState, apply_deliveries


def test_csv_round_trip_keeps_awkward_text_exactly(spark):
    # Made-up customer rows with commas, quotes, line breaks, empty text and leading zeros.
    at = dt.datetime(2024, 5, 1, 3, 4, 5, 123456)
    rows = [
        ("CUST0000000001", "Ana", 'O"Neil, Jr.', "a@x.test", "0987654321", dt.date(2024, 1, 1), "Line\nBreak", "", None, "50+", at),
        ("CUST0000000002", "मीरा", "  spaced  ", None, "", None, None, "S", "India", None, at),
        ("CUST0000000002", "मीरा", "  spaced  ", None, "", None, None, "S", "India", None, at),
    ]
    df = spark.createDataFrame(rows, SHOP_CUSTOMERS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "customers")
    write_csv(df, path)
    back = read_csv(spark, path, SHOP_CUSTOMERS)
    assert back.count() == 3
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_csv_roundtrip_load_reports_equal_tables(spark, sf0001):
    out = {r["table_name"]: r for r in jobs.csv_roundtrip_load(spark, sf0001).collect()}
    assert set(out) == {"shop_customers", "shop_products", "shop_transactions", "shop_transaction_items"}
    assert all(r["rows_equal"] and r["rows_written"] == r["rows_read"] for r in out.values())


def test_staging_twice_leaves_the_same_rows(spark, sf0001):
    staging = os.path.join(tempfile.mkdtemp(prefix="stage-"), "staging")
    at = dt.datetime(2025, 1, 1)
    first = {r["table_name"]: r["rows_stored"] for r in pipeline.stage_raw_tables(spark, sf0001, staging, at).collect()}
    second = {r["table_name"]: r["rows_stored"] for r in pipeline.stage_raw_tables(spark, sf0001, staging, at).collect()}
    raw = {name: df.count() for name, df in read_feeds(spark, sf0001).by_name().items()}
    assert first == second == raw


def test_export_counts_what_reads_back(spark, sf0001):
    out = {r["table_name"]: (r["row_count"], r["status"]) for r in jobs.export_warehouse_csv(spark, sf0001).collect()}
    fact_rows = jobs.build_star_schema(spark, sf0001).count()
    assert out["fact_sales"] == (fact_rows, "success")
    assert len(out) == 8 and all(status == "success" for _, status in out.values())


def _load(spark, data_dir, stops):
    feeds = read_feeds(spark, data_dir)
    production = build_production(feeds)
    root = tempfile.mkdtemp(prefix="incr-")
    for stop in stops:
        incremental.load_batches(
            spark, root, feeds.items, feeds.transactions,
            production.customers.select("customer_id"), production.products, stop,
        )
    return root, incremental.stored_fact(spark, root)


def test_incremental_result_does_not_depend_on_run_boundaries(spark, sf0001):
    feeds = read_feeds(spark, sf0001)
    hi = feeds.items.agg(F.max("batch_id")).first()[0]
    _, once = _load(spark, sf0001, [hi])
    root, many = _load(spark, sf0001, [hi // 5, hi // 3, hi // 2, hi - 3, hi])
    assert once.count() == many.count()
    assert once.exceptAll(many).count() == 0 and many.exceptAll(once).count() == 0
    # Replaying an already committed range adds nothing.
    production = build_production(feeds)
    again = incremental.load_batches(
        spark, root, feeds.items, feeds.transactions,
        production.customers.select("customer_id"), production.products, hi,
    )
    assert again is False
    assert incremental.stored_fact(spark, root).count() == many.count()


def _apply(state, run, lines, headers, **more):
    """Apply made-up deliveries: (item, order) pairs and order ids."""
    at = dt.datetime(2024, 1, run)
    lines = [(item, order, "P", 1, Decimal(5), Decimal(0), Decimal(5), at, run) for item, order in lines]
    headers = [(order, "C", at.date(), None, "UPI", None, Decimal(5), at, run) for order in headers]
    spark = state.spark
    return apply_deliveries(
        state, run, spark.createDataFrame(lines, SHOP_TRANSACTION_ITEMS), spark.createDataFrame(headers, SHOP_TRANSACTIONS), **more
    )


def _matched(state):
    return sorted((r.item_id, r.transaction_id, r.batch_id, r.header_batch_id) for r in state.read("matched", MATCHED_SCHEMA).collect())


def test_stopped_runs_compaction_and_a_new_catalogue_change_nothing(spark):
    state = DeliveryState(spark, tempfile.mkdtemp(prefix="state-"), buckets=4)
    _apply(state, 1, [("a", "T1"), ("b", "T2"), ("c", None)], ["T1"])

    def stop(matched, run):
        raise RuntimeError("made-up stop for the test")

    with pytest.raises(RuntimeError):
        _apply(state, 2, [("d", "T1"), ("e", "T4")], ["T2"], on_matched=stop)
    assert _matched(state) == [("a", "T1", 1, 1)]
    assert _apply(state, 2, [("d", "T1"), ("a", "T2")], ["T2"])
    assert not _apply(state, 2, [("x", "T1")], [])
    state.compact(buckets=3)
    for table in spark.catalog.listTables():
        if table.name.startswith("tillroll_"):
            spark.sql(f"DROP TABLE {table.name}")  # external tables: a new session doesn't know them, the files stay
    state = DeliveryState(spark, state.root, compact_after=1)
    _apply(state, 3, [("e", "T4"), ("b", "T1"), ("f", "T5")], ["T2"])
    _apply(state, 4, [], ["T4"])
    _apply(state, 5, [], ["T4", "T5"])
    assert _matched(state) == [("a", "T1", 1, 1), ("b", "T2", 1, 2), ("d", "T1", 2, 1), ("e", "T4", 3, 4), ("f", "T5", 3, 5)]


def test_lines_that_wait_are_found_by_their_unknown_orders(spark):
    state = DeliveryState(spark, tempfile.mkdtemp(prefix="state-"), buckets=4)
    _apply(state, 1, [("a", "T1"), ("b", "T2"), ("c", "T2"), ("d", None)], ["T1"])
    unknown = spark.read.parquet(os.path.join(state.path("unknown_orders"), "*"))
    assert [r.transaction_id for r in unknown.collect()] == ["T2"]
    assert sorted(r.item_id for r in state.memory().earlier("waiting").collect()) == ["b", "c"]


def test_runs_move_new_rows_only(spark):
    state = DeliveryState(spark, tempfile.mkdtemp(prefix="state-"), buckets=8)
    _apply(state, 1, [("a", "T1"), ("b", "T2")], ["T1"])
    memory = state.memory()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.createDataFrame([("a",)], "item_id string")
        plans = [
            new.join(memory.earlier("lines").select("item_id"), "item_id", "left_anti"),
            memory.earlier("waiting").join(memory.earlier("headers").select("transaction_id"), "transaction_id"),
        ]
        moved = [df._jdf.queryExecution().executedPlan().toString().count("Exchange") for df in plans]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert moved == [1, 0]


def test_first_delivery_is_final(spark, sf0001):
    fact = jobs.incremental_fact_append(spark, sf0001)
    assert fact.select("item_id").distinct().count() == fact.count()
    firsts = read_feeds(spark, sf0001).items.groupBy("item_id").agg(F.min("batch_id").alias("b"))
    joined = fact.join(firsts, "item_id")
    assert joined.where(F.col("first_batch_id") != F.col("b")).count() == 0
    assert fact.where(F.col("line_total") <= Decimal("0")).count() == 0


def test_inferred_csv_types_lose_leading_zeros_but_declared_ones_keep_them(spark):
    # Made-up phone values for the test.
    df = spark.createDataFrame([("0987654321", 3)], "phone string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "phones")
    write_csv(df, path)
    inferred = read_csv(spark, path)
    declared = read_csv(spark, path, df.schema)
    assert dict(inferred.dtypes)["phone"] != "string"
    assert declared.first()["phone"] == "0987654321"


def test_concurrent_jobs_return_in_order_and_raise_the_first_failure(spark):
    ok = pipeline.run_concurrently([lambda: spark.range(5).count(), lambda: spark.range(7).count()])
    assert ok == [5, 7]

    def fail():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        pipeline.run_concurrently([lambda: spark.range(3).count(), fail])
