"""Text standardisation and format tests for contact fields and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_email(email: Column) -> Column:
    """Email trimmed of surrounding white space and lower-cased; empty becomes null.

    White space is Unicode white space (no-break and wide spaces included);
    letters are lower-cased by Unicode rules. Inner characters, spaces
    included, are kept. Idempotent.
    """
    trimmed = F.regexp_replace(email, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    lowered = F.lower(trimmed)
    return F.when(lowered != "", lowered)


def standard_phone(phone: Column) -> Column:
    """Phone reduced to its ASCII digits; empty becomes null. Idempotent."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(digits != "", digits)


def full_name(first: Column, last: Column) -> Column:
    """``first`` + one space + ``last``, as stored; null when either part is null."""
    return F.concat(first, F.lit(" "), last)
