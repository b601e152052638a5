"""Exact money and ratio arithmetic as Spark column expressions.

Every money value is a decimal. Ratios (averages, shares, margins) are computed
exactly from their integer numerator and denominator and rounded half up once,
so a value such as 0.004999 never rounds twice into 0.01.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)


def half_up(col: Column, scale: int = 2) -> Column:
    """Round a decimal half up (Spark's ``round``; ``bround`` would round half even)."""
    return F.round(col, scale)


def _unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` as DECIMAL(38,0); exact for values with at most ``scale`` places."""
    if scale == 0:
        return col.cast(WIDE)
    return (col.cast(DecimalType(38, scale)) * F.lit(10**scale)).cast(WIDE)


def _int_div(numer: Column, denom: Column) -> Column:
    """Floor of ``numer / denom`` for non-negative DECIMAL(38,0) values, computed exactly."""
    remainder = F.pmod(numer, denom)
    return ((numer - remainder).cast(WIDE) / denom).cast(WIDE)


def _ratio_sql(num: str, den: str, num_scale: int, den_scale: int, factor: int, scale: int, precision: int) -> str:
    """SQL text of :func:`exact_ratio` for SQL operands (one expression, one JVM call)."""

    def unscaled(x: str, s: int) -> str:
        if s == 0:
            return f"CAST(({x}) AS DECIMAL(38,0))"
        return f"CAST(CAST(({x}) AS DECIMAL(38,{s})) * {10**s} AS DECIMAL(38,0))"

    a = f"({unscaled(num, num_scale)} * {factor})"
    b = unscaled(den, den_scale)
    shift = den_scale - num_scale + scale
    if shift >= 0:
        a = f"CAST({a} * {10**shift} AS DECIMAL(38,0))"
    else:
        b = f"CAST({b} * {10 ** (-shift)} AS DECIMAL(38,0))"
    numer = f"CAST(abs({a}) * 2 + abs({b}) AS DECIMAL(38,0))"
    denom = f"CAST(abs({b}) * 2 AS DECIMAL(38,0))"
    magnitude = f"CAST(CAST({numer} - pmod({numer}, {denom}) AS DECIMAL(38,0)) / {denom} AS DECIMAL(38,0))"
    signed = f"CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{magnitude} ELSE {magnitude} END"
    scaled = f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL({precision},{scale}))"
    return f"CASE WHEN {b} <> 0 THEN {scaled} END"


def exact_ratio(
    num: Column | str,
    den: Column | str,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
    scale: int = 2,
    precision: int = 22,
) -> Column:
    """``factor * num / den`` computed exactly and rounded half up to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the number of decimal places the inputs
    carry (2 for money, 0 for counts). With integers ``A`` and ``B`` such that the
    target is ``A / B * 10**-scale``, the result is ``sign * ((2|A| + |B|) div 2|B|)``,
    which is round-half-up of ``A / B``. Null when ``den`` is zero or an input is null.
    Operands given as SQL text (column names or expressions) build one SQL expression.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_ratio_sql(num, den, num_scale, den_scale, factor, scale, precision))
    if isinstance(num, str):
        num = F.expr(num)
    if isinstance(den, str):
        den = F.expr(den)
    a = _unscaled(num, num_scale) * F.lit(factor)
    b = _unscaled(den, den_scale)
    shift = den_scale - num_scale + scale
    if shift >= 0:
        a = a * F.lit(10**shift)
    else:
        b = b * F.lit(10 ** (-shift))
    a, b = a.cast(WIDE), b.cast(WIDE)
    abs_b = F.abs(b).cast(WIDE)
    magnitude = _int_div(
        (F.abs(a) * F.lit(2) + abs_b).cast(WIDE),
        (abs_b * F.lit(2)).cast(WIDE),
    )
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    scaled = (signed.cast(WIDE) / F.lit(10**scale)).cast(DecimalType(precision, scale))
    return F.when(b != 0, scaled)


def exact_mean(total: Column | str, count: Column | str, *, scale_in: int = 2, precision: int = 16) -> Column:
    """Mean ``total / count`` rounded half up to 2 places; null when ``count`` is 0."""
    return exact_ratio(total, count, num_scale=scale_in, den_scale=0, precision=precision)


def line_total(quantity: Column, unit_price: Column, discount_percentage: Column) -> Column:
    """``round(quantity * unit_price * (1 - discount/100), 2)`` in exact decimal, half up.

    Null when any operand is null. All factors are decimals and the product keeps all
    its places, so it is rounded once.
    """
    q = quantity.cast(DecimalType(10, 0))
    whole = F.lit(100).cast(DecimalType(3, 0))
    exact = q * unit_price * (whole - discount_percentage) * F.lit(Decimal("0.01"))
    return half_up(exact, 2).cast(DecimalType(22, 2))
