"""Exact distribution statistics over weighted value counts.

Quartiles follow linear interpolation at position ``1 + p (n - 1)`` of the
sorted values (type 7 of Hyndman and Fan), which Spark's exact ``percentile``
computes.  All statistics here take a table of ``(keys..., value, weight)``
rows: the facts are first counted by group and value in a plain hash
aggregate, so the exact percentile buffers only ever hold one entry per
distinct value of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import round_half_even

QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_STATS = ("n", "mean", "median", "q1", "q3", "min", "max")


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per group and non-null value, as ``_w``."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(w.alias("_w"))


def summary_stats(counts: DataFrame, keys: Sequence[str], value: str,
                  digits: int | None = None, nulls: str = "skip") -> DataFrame:
    """Count, mean, quartiles, min and max per group from ``value_counts`` rows.

    ``digits`` rounds every statistic half to even.  ``nulls`` only matters
    when the counts include null values: "skip" ignores them, "propagate"
    makes every statistic of such a group null.
    """
    v = F.col(value)
    w = F.col("_w")
    has_null = F.sum(F.when(v.isNull(), w).otherwise(0)) > 0
    valid_w = F.when(v.isNotNull(), w)
    q = F.percentile(v, list(QUARTILES), valid_w)
    out = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(valid_w), F.lit(0)).alias("n"),
        F.try_divide(F.sum(v.cast("long") * w).cast("double"), F.sum(valid_w).cast("double")).alias("mean"),
        q.alias("_q"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        has_null.alias("_has_null"),
    )
    stats = {
        "mean": F.col("mean"),
        "median": F.col("_q")[1],
        "q1": F.col("_q")[0],
        "q3": F.col("_q")[2],
        "min": F.col("min"),
        "max": F.col("max"),
    }
    cols = []
    for name, expr in stats.items():
        if digits is not None:
            expr = round_half_even(expr, digits)
        if nulls == "propagate":
            expr = F.when(~F.col("_has_null"), expr)
        cols.append(expr.cast("double").alias(name))
    return out.select(*keys, F.col("n").cast("long").alias("n"), *cols)


def stat_points(summary: DataFrame, keys: Sequence[str],
                stats: Sequence[str] = ("q1", "median", "q3", "min", "max")) -> DataFrame:
    """Long form ``(keys..., mean, stat, value)``: one row per statistic."""
    return summary.unpivot([*keys, "mean"], list(stats), "stat", "value")


def boxplot_stats(counts: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles and whiskers per group.

    Fences lie ``whisker`` interquartile ranges beyond the box.  A whisker ends
    at the most extreme value inside its fence, but never inside the box:
    lower = least(q1, smallest value >= lower fence), upper likewise.
    """
    v = F.col(value)
    fenced = boxplot_fences(counts, keys, value, whisker)
    inside = v.between(F.col("lower_fence"), F.col("upper_fence"))
    out = fenced.groupBy(*keys).agg(
        F.sum("_w").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, v)).alias("_lo"),
        F.max(F.when(inside, v)).alias("_hi"),
    )
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.least("q1", F.col("_lo").cast("double")).alias("lower_whisker"),
        "q1", "median", "q3",
        F.greatest("q3", F.col("_hi").cast("double")).alias("upper_whisker"),
    )


def boxplot_fences(counts: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """``counts`` with each group's quartiles and fences alongside.

    The counts table holds one row per group and distinct value, so the
    window over a group stays small however many facts the group has; window
    partitioning also keeps null group keys together.
    """
    group = Window.partitionBy(*keys)
    q = F.percentile(F.col(value), list(QUARTILES), F.col("_w")).over(group)
    with_q = counts.withColumn("_q", q)
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return with_q.select(
        *counts.columns,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        (F.col("_q")[0] - whisker * iqr).alias("lower_fence"),
        (F.col("_q")[2] + whisker * iqr).alias("upper_fence"),
    )


def differs(value: Column) -> Column:
    """Whether a group's non-null values are not all the same (an aggregate)."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pairwise_correlation(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns, long form ``(var_x, var_y, r)``.

    Each pair uses the rows where both values are present (pairwise complete).
    r is null where either column is constant over those rows, which is read from
    its smallest and largest value: sums of squares merged from several tasks
    need not come out as zero.  One global aggregate computes all pairs.
    """
    exprs = []
    for i, x in enumerate(variables):
        for y in variables[i:]:
            xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
            r = F.lit(1.0) if x == y else F.try_divide(
                F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
            varies = differs(F.when(yc.isNotNull(), xc)) & differs(F.when(xc.isNotNull(), yc))
            exprs.append(F.when(varies, r).alias(f"{x}\u0001{y}"))
    wide = df.agg(*exprs)
    rows = []
    for i, x in enumerate(variables):
        for y in variables:
            a, b = (x, y) if variables.index(x) <= variables.index(y) else (y, x)
            rows.append(F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"),
                                 F.col(f"`{a}\u0001{b}`").cast("double").alias("r")))
    return wide.select(F.inline(F.array(*rows)))
