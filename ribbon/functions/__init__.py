"""Column-level rules: parsing raw text, rounding, calendar buckets."""

from ribbon.functions.parsing import text_bool, text_long, text_time
from ribbon.functions.numeric import round_ratio, usd
from ribbon.functions.text import normalize_recipient

__all__ = [
    "text_bool",
    "text_long",
    "text_time",
    "round_ratio",
    "usd",
    "normalize_recipient",
]
