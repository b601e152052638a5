"""Order of the build's stages, exported columns, tolerances and segments on small rows."""

import os

import pytest

from tillroll.operators import quality
from tillroll.operators.warehouse import FACT_COLUMNS
from tillroll.plans import behaviour, pipeline


def test_failed_check_stops_before_cleaning(spark, sf0001, tmp_path, monkeypatch):
    def fail(feeds):
        raise RuntimeError("check failed")

    monkeypatch.setattr(quality, "data_quality_report", fail)
    with pytest.raises(RuntimeError, match="check failed"):
        pipeline.build_star_schema(spark, sf0001, str(tmp_path))
    assert not os.path.exists(tmp_path / "production")


def test_tolerance_below_a_cent(spark):
    line = "select 1 quantity, cast(2 as decimal(12,2)) unit_price, cast(0 as decimal(5,2)) discount_percentage"
    rows = spark.sql(f"{line}, cast(2.01 as decimal(12,2)) line_total")
    assert rows.where(quality.line_total_mismatch(0.005)).count() == 1
    assert rows.where(quality.line_total_mismatch(0.01)).count() == 0


def test_frequent_buyers_who_stopped_are_at_risk(spark):
    cases = " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in behaviour.RFM_SEGMENTS)
    assert spark.sql(f"select CASE {cases} END from (select 1 r_score, 5 f_score)").first()[0] == "At Risk"


def test_exported_fact_has_the_fact_columns(spark, sf0001, tmp_path):
    star = pipeline.build_star_schema(spark, sf0001, str(tmp_path / "work")).star
    pipeline.export_warehouse_csv(spark, lambda: star, str(tmp_path / "out"))
    assert spark.read.csv(str(tmp_path / "out" / "fact_sales"), header=True).columns == FACT_COLUMNS
