"""Column expressions: money, calendar, keys, text and banding."""

from tillroll.functions.bands import band
from tillroll.functions.dates import date_key, day_name, is_weekend, month_name
from tillroll.functions.keys import id_key
from tillroll.functions.money import exact_mean, exact_ratio, half_up, line_total
from tillroll.functions.text import full_name, standard_email, standard_phone

__all__ = [
    "band",
    "date_key",
    "day_name",
    "exact_mean",
    "exact_ratio",
    "full_name",
    "half_up",
    "id_key",
    "is_weekend",
    "line_total",
    "month_name",
    "standard_email",
    "standard_phone",
]
