"""Stored layers keep what later steps need, so that rows aren't joined or read whole again."""

import datetime as dt

from tillroll.operators import history
from tillroll.operators.warehouse import build_star
from tillroll.plans import pipeline
from tillroll.sources.feeds import read_feeds
from tillroll.sources.sinks import read_csv, write_csv, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_fact_of_stored_lines_needs_no_join(spark, sf0001, tmp_path):
    pipeline.clean_to_production(spark, read_feeds(spark, sf0001), str(tmp_path / "p"), dt.datetime(2025, 1, 1))
    fact = build_star(spark, pipeline.read_production(spark, str(tmp_path / "p"))).fact
    assert fact.count() > 0
    assert "Join" not in _plan(fact)


def test_orders_are_checked_against_the_few_unknown_customers(spark, sf0001, tmp_path):
    feeds = read_feeds(spark, sf0001)
    pipeline.clean_to_production(spark, feeds, str(tmp_path / "p"), dt.datetime(2025, 1, 1))
    stored = spark.read.parquet(str(tmp_path / "p" / "unknown_references" / "shop_transactions" / "customer_id"))
    accepted = {r.customer_id for r in pipeline.read_accepted(spark, str(tmp_path / "p"), "shop_customers").collect()}
    named = {r.customer_id for r in feeds.transactions.select("customer_id").collect()} - {None}
    assert sorted(r.customer_id for r in stored.collect()) == sorted(named - accepted) != []


def test_history_records_move_once(spark):
    records = spark.createDataFrame([("C1", dt.date(2024, 1, 1), "A")], "id string, day date, state string")
    merged = history.merge_history(records.withColumnRenamed("day", "effective_date"), records, "id", ("state",))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_csv_files_stay_small(spark, tmp_path):
    rows = spark.range(0, 10, 1, 1)
    write_csv(rows, str(tmp_path / "csv"), rows_per_file=4)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert read_csv(spark, str(tmp_path / "csv"), rows.schema).count() == 10
