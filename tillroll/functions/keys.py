"""Surrogate keys for dimension and fact rows.

A key is a pure function of the natural id (and, for a dimension version, its
effective date), so it needs no global numbering, no shuffle and no driver
state, is stable across reruns and partitionings, and survives task retries.

An id of the shape ``PREFIX`` + digits maps to ``width * 10**W + number``
(``W`` the widest digit count supported), so ids differing only in zero
padding stay apart and the mapping is collision-free at any volume. A version
date is packed into the low 16 bits. Any other id falls back to a 62-bit hash
in the negative range, disjoint from the numeric range. Two hashes may be
equal, so builds call :func:`require_unique_keys` on what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_BITS = 16
# Widest digit run that still fits a signed 64-bit key, without and with a version date.
_MAX_DIGITS = 17
_MAX_DIGITS_VERSIONED = 13


def id_key_sql(natural_id: str, prefix: str, *, version_date: str | None = None) -> str:
    """SQL text of :func:`id_key` for SQL operands."""
    max_digits = _MAX_DIGITS if version_date is None else _MAX_DIGITS_VERSIONED
    pattern = f"^{prefix}[0-9]{{1,{max_digits}}}$"
    digits = f"substring({natural_id}, {len(prefix) + 1}, {max_digits})"
    number = f"CAST(length({digits}) AS BIGINT) * {10**max_digits} + CAST({digits} AS BIGINT)"
    hashed = natural_id
    if version_date is not None:
        days = f"datediff({version_date}, DATE'1970-01-01')"
        number = f"({number}) * {1 << _DATE_BITS} + pmod({days}, {1 << _DATE_BITS})"
        hashed = f"{natural_id}, {version_date}"
    fallback = f"-pmod(xxhash64({hashed}), {1 << 62}) - 1"
    return f"CAST(CASE WHEN {natural_id} RLIKE '{pattern}' THEN {number} ELSE {fallback} END AS BIGINT)"


def id_key(natural_id: Column | str, prefix: str, *, version_date: Column | str | None = None) -> Column:
    """64-bit surrogate key of ``natural_id`` (and ``version_date`` when given)."""
    if isinstance(natural_id, str) and (version_date is None or isinstance(version_date, str)):
        return F.expr(id_key_sql(natural_id, prefix, version_date=version_date))
    if isinstance(natural_id, str):
        natural_id = F.col(natural_id)
    if isinstance(version_date, str):
        version_date = F.col(version_date)
    max_digits = _MAX_DIGITS if version_date is None else _MAX_DIGITS_VERSIONED
    pattern = f"^{prefix}[0-9]{{1,{max_digits}}}$"
    digits = F.substring(natural_id, len(prefix) + 1, max_digits)
    number = F.length(digits).cast("bigint") * F.lit(10**max_digits) + digits.cast("bigint")
    hashed_parts = [natural_id]
    if version_date is not None:
        days = F.datediff(version_date, F.lit("1970-01-01").cast("date"))
        number = number * F.lit(1 << _DATE_BITS) + F.pmod(days, F.lit(1 << _DATE_BITS))
        hashed_parts.append(version_date)
    fallback = -(F.pmod(F.xxhash64(*hashed_parts), F.lit(1 << 62))) - F.lit(1)
    return F.when(natural_id.rlike(pattern), number).otherwise(fallback).cast("bigint")


def require_unique_keys(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` where two rows share a hashed key.

    Only hashed keys are negative and only they can be equal, so the filter
    prunes a stored table whose ids all have the usual shape to nothing.
    """
    clash = rows.where(F.col(key) < 0).groupBy(key).count().where("count > 1").select(key).first()
    if clash is not None:
        raise ValueError(f"{key} {clash[0]} stands for several ids")
