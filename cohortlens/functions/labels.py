"""Group labels, status indicators and score bands.

The same yes/no source column is labelled in three ways, and each report uses
the one it was defined with:

* copy: the raw text, unchanged (workbook sheets);
* strict: case-insensitive 'yes' / 'no', anything else null (dashboard);
* lenient: case-insensitive 'yes' is a member, any other non-null text is a
  non-member, null stays null (presentation summaries).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English-learner and special-education label pairs (member, non-member).
EL_LABELS = ("EL", "Non-EL")
SPED_LABELS = ("SPED", "Non-SPED")

# Right-closed score bands: edges and their labels, lowest band first.
SCORE_BIN_EDGES = (0, 50, 60, 70, 80, 90, 100)
SCORE_BIN_LABELS = ("0-50", "51-60", "61-70", "71-80", "81-90", "91-100")

# Canonical attendance statuses, keyed by their trimmed lower-case spelling.
CANONICAL_STATUS = {"present": "Present", "absent": "Absent", "tardy": "Tardy", "excused": "Excused"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_label(c, member: str, non_member: str) -> Column:
    """'yes' -> member, 'no' -> non-member (ignoring case, not trimmed); else null."""
    low = F.lower(_col(c))
    return F.when(low == "yes", member).when(low == "no", non_member)


def lenient_label(c, member: str, non_member: str) -> Column:
    """'yes' -> member (ignoring case); any other non-null text -> non-member."""
    c = _col(c)
    return F.when(F.lower(c) == "yes", member).when(c.isNotNull(), non_member)


def label_code(label, member: str, non_member: str) -> Column:
    """1 for the member label, 0 for the non-member label, null otherwise."""
    label = _col(label)
    return F.when(label == member, 1).when(label == non_member, 0).cast("int")


def status_flag(status, value: str, null_status_as_zero: bool = True) -> Column:
    """0/1 indicator of ``lower(status) == value``.

    With ``null_status_as_zero`` a null status gives 0 (workbook rule);
    otherwise it gives null (presentation rule).
    """
    low = F.lower(_col(status))
    if null_status_as_zero:
        return low.eqNullSafe(value).cast("int")
    return (low == value).cast("int")


def score_bin(score, edges=SCORE_BIN_EDGES, labels=SCORE_BIN_LABELS,
              include_lowest: bool = False) -> Column:
    """Right-closed band ``(lo, hi]`` of a score; out-of-range and null give null.

    ``include_lowest`` also puts a score equal to the first edge in the first band.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of adjacent edges")
    score = _col(score)
    expr = None
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        low_ok = (score >= lo) if (include_lowest and i == 0) else (score > lo)
        cond = low_ok & (score <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def canonical_status(status) -> Column:
    """Trimmed, lower-cased status mapped to its canonical spelling.

    Known spellings map to 'Present', 'Absent', 'Tardy' or 'Excused'; any other
    non-null value, the empty string included, maps to 'Unknown'.
    """
    status = _col(status)
    key = F.lower(F.trim(status))
    expr = F.when(status.isNull(), F.lit(None).cast("string"))
    for raw, canon in CANONICAL_STATUS.items():
        expr = expr.when(key == raw, canon)
    return expr.otherwise("Unknown")


def is_valid_score(score) -> Column:
    """Score within the valid range 0 to 100 (null is not valid)."""
    return _col(score).between(0, 100)
