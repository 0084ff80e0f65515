"""Versioned rows: exact copies and re-sent corrections.

Fact rows are re-sent with a later ``recorded_at`` when they are corrected,
and some deliveries repeat a row exactly.  Rows equal in key and
``recorded_at`` are copies, so the latest row of a key is well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str, order: str = "recorded_at") -> DataFrame:
    """The latest row of each key (greatest ``order``), all columns kept.

    A ``row_number() = 1`` filter over the key: Spark plans it with a
    group limit ahead of the shuffle, so each map task already keeps only its
    newest row per key, and the rows stay in Tungsten format throughout
    (about twice as fast as ``max_by`` over a row struct).  Copies tie on
    ``order`` and are identical, so which one wins does not matter.
    """
    newest = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")

