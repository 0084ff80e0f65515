"""cohortlens: school-records analytics on Apache Spark.

The library loads and validates student, school, attendance and assessment
tables, joins and labels them, and computes attendance rates, at-risk lists,
group comparisons, score distributions, pivots, correlations, change-feed
roll-ups and exportable report tables.  Every job is a lazy DataFrame plan, so
Catalyst prunes columns, pushes filters into the Parquet scan and chooses join
strategies from table sizes.

Layout:
    sources    readers for the six tables (Parquet, CSV, JDBC, raw uploads)
    sinks      dataset writers, partition-replacing exports, keyed merges
    functions  column expressions: labels, flags, bins, rounding, dates, text
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the named report queries, bound to the school tables
    streaming  Structured Streaming jobs over the attendance and score feeds
"""

from cohortlens.session import build_session, shared_dir
from cohortlens.sources.tables import SchoolTables

__all__ = ["build_session", "shared_dir", "SchoolTables"]
