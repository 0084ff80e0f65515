"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c) -> Column:
    """Trim, lower-case and collapse inner white space to one space."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
