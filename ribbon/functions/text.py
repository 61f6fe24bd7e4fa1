"""Normalisation of free text typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode spaces included.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def normalize_recipient(email: Column | str) -> Column:
    """Recipient address trimmed and lowercased; NULL when nothing is left."""
    c = F.col(email) if isinstance(email, str) else email
    cleaned = F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(cleaned != F.lit(""), cleaned)
