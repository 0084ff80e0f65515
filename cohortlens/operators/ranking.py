"""Ranks within groups, computed over distinct values rather than rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_null_safe


def percent_rank_in_group(df: DataFrame, keys: Sequence[str], value: str,
                          out: str = "pct_rank") -> DataFrame:
    """``(rank - 1) / (n - 1)`` of ``value`` within each group, 0 for a group of one.

    Ties share the lowest rank.  Instead of a window over every row of a group
    (one task for the largest group), the rows are counted per group and
    distinct value, the cumulative counts come from a window over those
    counts, and the ranks are joined back on (group, value).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    before = group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        *keys, value,
        (F.coalesce(F.sum("_c").over(before), F.lit(0)) + 1).alias("_rank"),
        F.sum("_c").over(group).alias("_n"),
    ).select(
        *keys, value,
        F.when(F.col("_n") == 1, F.lit(0.0))
         .otherwise((F.col("_rank") - 1).cast("double") / (F.col("_n") - 1)).alias(out),
    )
    return join_null_safe(df.where(F.col(value).isNotNull()), ranked, [*keys, value])
