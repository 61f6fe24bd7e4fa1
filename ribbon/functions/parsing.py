"""Parsing of raw extract text into typed values.

Raw extracts carry every non-key field as text exactly as exported.  These
rules turn that text into values, giving NULL for anything unreadable
instead of failing the job.  All of them are built-in column expressions,
so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by ' ' or 'T', HH:MM:SS, a fraction of up to
# six digits and a 'Z' or +HH:MM / -HH:MM offset.
TEXT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"
)

# Signed decimal integer text.
TEXT_LONG_PATTERN = r"^[+-]?\d+$"

# Text booleans, compared after trimming and lowercasing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_time(c: Column | str) -> Column:
    """Text to a UTC ``timestamp_ntz``; NULL unless it is a valid ISO time.

    The trimmed text must match ``TEXT_TIME_PATTERN``; it is then read by
    Spark's own ISO timestamp cast, which rejects impossible calendar values
    (month 13, 30 February, hour 24) and applies an offset, so
    ``2025-10-21T22:21:47+02:00`` becomes ``2025-10-21 20:21:47``.  A date
    alone means midnight.  Offsets beyond the +-18:00 that time zones use
    give NULL.  Relies on the UTC session time zone set by
    ``ribbon.session.tune``.  One pattern test and one cast per value keep
    the expression small enough for whole-stage code generation.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(TEXT_TIME_PATTERN), s.try_cast("timestamp").cast("timestamp_ntz"))


def text_long(c: Column | str) -> Column:
    """Trimmed signed integer text to a long; NULL otherwise or out of range.

    ``'1,200'``, ``'12.00'``, ``'n/a'`` and ``''`` all give NULL.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(TEXT_LONG_PATTERN), s.try_cast("long"))


def text_bool(c: Column | str) -> Column:
    """Trimmed text in any case to a boolean; NULL for anything else."""
    s = F.lower(F.trim(_col(c)))
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))


def key_long(c: Column | str) -> Column:
    """A key or reference column as a long; accepts longs or integer text."""
    return text_long(_col(c).cast("string"))
