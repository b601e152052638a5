"""Column functions against plain Python on built rows (edge cases and random values)."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import band, exact_ratio, id_key, line_total, standard_email, standard_phone
from tillroll.functions.dates import date_key, day_name, month_name

CENT = Decimal("0.01")


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2, allow_nan=False)
counts = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money, counts), min_size=1, max_size=30))
def test_exact_ratio_is_half_up_of_the_true_quotient(spark, rows):
    df = spark.createDataFrame(rows, "n decimal(12,2), d decimal(12,2), c bigint")
    out = df.select(
        exact_ratio("n", "d", num_scale=2, den_scale=2, factor=100, precision=30).alias("pct"),
        exact_ratio("n", "c", num_scale=2, precision=30).alias("mean"),
    ).collect()
    for (n, d, c), r in zip(rows, out):
        assert r["pct"] == (None if d == 0 else _half_up(Decimal(100) * n / d))
        assert r["mean"] == (None if c == 0 else _half_up(n / Decimal(c)))


def test_ratio_rounds_half_up_at_the_boundary(spark):
    # 0.005 rounds up, 0.004999... rounds down, negatives mirror.
    rows = [(Decimal("1.00"), 200), (Decimal("0.99"), 200), (Decimal("-1.00"), 200), (Decimal("10.00"), 3)]
    df = spark.createDataFrame(rows, "n decimal(12,2), c bigint")
    got = [r[0] for r in df.select(exact_ratio("n", "c", num_scale=2)).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("-0.01"), Decimal("3.33")]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(-5, 1000)),
            st.one_of(st.none(), st.decimals(min_value=0, max_value=Decimal("99999.99"), places=2)),
            st.one_of(st.none(), st.decimals(min_value=Decimal("-5.00"), max_value=Decimal("150.00"), places=2)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_line_total_matches_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "q int, p decimal(12,2), d decimal(5,2)")
    got = [r[0] for r in df.select(line_total(F.col("q"), F.col("p"), F.col("d"))).collect()]
    for (q, p, d), g in zip(rows, got):
        if q is None or p is None or d is None:
            assert g is None
        else:
            assert g == _half_up(Decimal(q) * p * (Decimal(1) - d / Decimal(100)))


def test_keys_are_distinct_across_widths_and_versions(spark):
    ids = ["CUST1", "CUST01", "CUST0000000001", "CUST0000000002", "cust0000000001", "CUST 0001", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    keys = [r[0] for r in df.select(id_key("id", "CUST")).collect()]
    assert len(set(k for k in keys[:-1])) == len(ids) - 1
    assert keys[-1] is None or isinstance(keys[-1], int)
    canonical = [k for i, k in zip(ids, keys) if i and i.startswith("CUST") and i[4:].isdigit()]
    assert all(k >= 0 for k in canonical)
    versions = spark.createDataFrame(
        [("CUST0000000001", dt.date(2023, 1, 1)), ("CUST0000000001", dt.date(2023, 1, 2))], "id string, d date"
    )
    vkeys = [r[0] for r in versions.select(id_key("id", "CUST", version_date="d")).collect()]
    assert len(set(vkeys)) == 2


def test_band_puts_a_bound_in_the_higher_band(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("999.99", "1000", "4999.99", "5000", "10000")] + [(None,)], "x decimal(12,2)")
    labels = ["a", "b", "c", "d"]
    got = [r[0] for r in df.select(band(F.col("x"), [1000, 5000, 10000], labels)).collect()]
    assert got == ["a", "b", "b", "c", "d", None]


def test_contact_standardisation(spark):
    # Made-up contact values for the test.
    rows = [
        ("  Ana.Ray@Example.COM ", "(756) 071-1974"), ("", "  "), (None, None), ("ÉLODIE@X.TEST", "+91 98-76"),
        ("\u00a0Wide@Space.Test\u2003", "0044"),
    ]
    df = spark.createDataFrame(rows, "email string, phone string")
    out = df.select(standard_email(F.col("email")).alias("e"), standard_phone(F.col("phone")).alias("p"))
    again = out.select(standard_email(F.col("e")), standard_phone(F.col("p")))
    got = [tuple(r) for r in out.collect()]
    assert got == [
        ("ana.ray@example.com", "7560711974"), (None, None), (None, None), ("élodie@x.test", "919876"),
        ("wide@space.test", "0044"),
    ]
    assert [tuple(r) for r in again.collect()] == got


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2023, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(date_key(F.col("d")), month_name(F.month("d")), day_name(F.col("d")), F.weekofyear("d")).collect()]
    assert got == [(20241230, "December", "Monday", 1), (20230101, "January", "Sunday", 52)]
