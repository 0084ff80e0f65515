"""The next event of the same key, without gathering a key into one task.

``lead()`` over a window partitioned by key sends every event of a key to one
task, so one key holding a large share of all events becomes one huge sorted
partition.  Here events are bucketed by key and UTC day: the next event is
either the next one in the same (key, day) bucket, or the first event of the
key's next day that has events.  Both windows stay small: one over a key's
events of a single day, one over the distinct days of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date


def next_event_time(df: DataFrame, key: str, ts: str, tiebreak: str, out: str = "next_ts") -> DataFrame:
    """``df`` with ``out``: the ``ts`` of the key's next event in (ts, tiebreak) order, or null."""
    events = df.withColumn("_day", utc_date(ts))
    in_day = Window.partitionBy(key, "_day").orderBy(ts, tiebreak)
    events = events.withColumn("_next_in_day", F.lead(ts).over(in_day))
    days = events.groupBy(key, "_day").agg(F.min(ts).alias("_first_ts"))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_next_day_first", F.lead("_first_ts").over(by_day)).drop("_first_ts")
    joined = events.join(days, [key, "_day"], "left")
    return joined.withColumn(out, F.coalesce("_next_in_day", "_next_day_first")).drop(
        "_day", "_next_in_day", "_next_day_first")
