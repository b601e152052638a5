"""The stored star is rebuilt when feeds or rules change; hot keys are split; keys stay unique; reports say why they fail."""

import dataclasses
import datetime as dt
import json
import os
import shutil
from contextlib import contextmanager

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tillroll.functions.keys import id_key, require_unique_keys
from tillroll.operators import cleanse, history
from tillroll.operators.warehouse import fact_sales
from tillroll.plans import pipeline
from tillroll.schemas import CORE_FEEDS


@pytest.fixture
def raw(sf0001, tmp_path) -> str:
    for name in CORE_FEEDS:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_star_is_rebuilt_when_feeds_or_rules_change(spark, raw, monkeypatch):
    builds = []
    build = pipeline.build_star_schema
    monkeypatch.setattr(pipeline, "build_star_schema", lambda *args: builds.append(args) or build(*args))
    first = pipeline.stored_star(spark, raw, dt.date(2025, 2, 1))
    jobs_so_far = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    pipeline.star_version(spark, raw, dt.date(2025, 2, 1))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(None) == jobs_so_far  # no feed is read
    assert pipeline.stored_star(spark, raw, dt.date(2025, 2, 1)).fact.count() == first.fact.count() > 0
    assert len(builds) == 1

    path = os.path.join(raw, "shop_products.parquet")
    before = os.stat(path)
    products = pq.read_table(path)
    at = products.column_names.index("brand")
    pq.write_table(products.set_column(at, "brand", pc.utf8_reverse(products.column(at))), path)
    os.utime(path, (before.st_atime, before.st_mtime))
    pipeline.stored_star(spark, raw, dt.date(2025, 2, 1))
    assert len(builds) == 2

    rules = cleanse.ROW_RULES["shop_products"]
    monkeypatch.setitem(cleanse.ROW_RULES, "shop_products", dataclasses.replace(rules, lengths={"brand": 3}))
    stricter = pipeline.stored_star(spark, raw, dt.date(2025, 2, 1))
    assert len(builds) == 3
    assert stricter.products.where("length(brand) > 3").count() == 0


@contextmanager
def low_skew_thresholds(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _splits(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def _stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_hot_products_are_split_in_joins_by_date(spark, tmp_path):
    # Made-up lines, of which nine in ten sell one product.
    lines = spark.range(0, 50_000, 1, 8).selectExpr("if(id % 10 = 0, id, 1) product_id", "date'2024-05-01' day", "uuid() note")
    versions = spark.range(50_000).selectExpr("id product_id", "date'2023-01-01' effective_date", "cast(null as date) end_date")
    with low_skew_thresholds(spark):
        kept = _stored(history.with_validity_start(versions, "product_id"), tmp_path / "history")
        assert _splits(history.as_of_join(lines, kept, "product_id", "day", "p_"))


def test_hot_products_are_split_in_the_fact(spark, tmp_path):
    # Made-up lines, of which nine in ten sell one product.
    lines = spark.range(0, 50_000, 1, 8).selectExpr(
        "concat('ITEM', id) item_id", "concat('TXN', id) transaction_id",
        "concat('PROD', if(id % 10 = 0, id, 1)) product_id", "1 quantity", "cast(5 as decimal(12,2)) unit_price",
        "cast(0 as decimal(5,2)) discount_percentage", "cast(5 as decimal(12,2)) line_total",
    )
    orders = spark.range(50_000).selectExpr(
        "concat('TXN', id) transaction_id", "concat('CUST', id) customer_id", "date'2024-05-01' transaction_date", "'UPI' payment_method"
    )
    products = spark.range(50_000).selectExpr("concat('PROD', id) product_id", "cast(3 as decimal(12,2)) cost")
    tables = [_stored(df, tmp_path / name) for name, df in (("lines", lines), ("orders", orders), ("products", products))]
    with low_skew_thresholds(spark):
        assert _splits(fact_sales(*tables))


def test_ids_of_any_shape_get_their_own_keys(spark):
    ids = ["PROD1", "PROD01", "PROD001", "prod1", "1", "", " PROD1", "PROD1 ", "PROD-1", "PROD12345678901234567", "PROD123456789012345678", "é"]
    keyed = spark.createDataFrame([(i,) for i in ids], "id string").select(id_key("id", "PROD").alias("k"))
    assert keyed.distinct().count() == len(ids)
    require_unique_keys(keyed, "k")


def test_a_hashed_key_of_two_ids_stops_the_build(spark):
    with pytest.raises(ValueError, match="-7"):
        require_unique_keys(spark.createDataFrame([(5,), (-7,), (-7,)], "k long"), "k")


def test_own_sql_reports_and_reasons_of_failures(spark, raw, tmp_path):
    star = pipeline.build_star_schema(spark, raw, str(tmp_path / "build")).star
    own = {
        "sales_by_type": "select payment_type, count(*) n from fact_sales join dim_payment_method using (payment_method_key) group by 1",
        "broken": "select no_such_column from fact_sales",
    }
    out = str(tmp_path / "reports")
    runs = {r["report_name"]: r for r in pipeline.run_analytics_reports(spark, star, out, own).collect()}
    assert len(runs) == 12
    assert (runs["sales_by_type"]["status"], runs["sales_by_type"]["row_count"]) == ("success", 2)
    assert runs["broken"]["status"] == "failed"
    counted = spark.read.csv(os.path.join(out, "sales_by_type"), header=True, inferSchema=True).agg({"n": "sum"}).first()[0]
    assert counted == star.fact.count()
    errors = {r["report_name"]: r["error"] for r in spark.read.json(os.path.join(out, "_run_report")).collect()}
    assert "no_such_column" in errors["broken"]


def test_load_report_says_why_a_feed_failed(spark, raw, tmp_path):
    os.rename(os.path.join(raw, "shop_products.parquet"), os.path.join(raw, "elsewhere.parquet"))
    staging = tmp_path / "staging"
    report = pipeline.stage_raw_tables(spark, raw, str(staging), dt.datetime(2025, 1, 1))
    assert report.columns == ["table_name", "rows_read", "rows_stored", "status"]
    lines = [json.loads(line) for part in (staging / "_load_report").glob("part-*") for line in part.read_text().splitlines()]
    errors = {line["table_name"]: line.get("error") for line in lines}
    assert "shop_products" in errors.pop("shop_products") and set(errors.values()) == {None}
