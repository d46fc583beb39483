"""The latest earlier event for each moment, without gathering a key's whole history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(moments: DataFrame, events: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """For each distinct (``keys``, ``time``) of ``moments`` the last event with these keys, up to that time.

    Returns ``keys``, ``time``, ``event_time`` and ``event_value``; moments without an earlier event are
    left out. Of several events at one time the smallest ``value`` counts, NULL last. NULL keys or
    times match nothing.

    Each key's history is cut into days. A first pass looks for an event on the same day, a
    second one at the last event of each earlier day. So no task gets more rows of a key than a
    day has different times or the history has days, however busy the key is.
    """
    keys = list(keys)
    present = " and ".join(f"`{c}` is not null" for c in (*keys, time))
    day = F.to_date(time).alias("day")
    event = F.struct(F.col(time).alias("event_time"), F.min(value).alias("event_value")).alias("event")
    seen = events.where(present).groupBy(*keys, time).agg(event).select(*keys, day, time, "event", F.lit(False).alias("asks"))
    asked = moments.where(present).select(*keys, time).distinct()
    asked = asked.select(*keys, day, time, F.lit(None).cast(seen.schema["event"].dataType).alias("event"), F.lit(True).alias("asks"))

    within_day = Window.partitionBy(*keys, "day").orderBy(time, "asks")
    found = seen.unionByName(asked).withColumn("same_day", F.last("event", ignorenulls=True).over(within_day))
    days = seen.unionByName(asked).groupBy(*keys, "day").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "day", F.last("last", ignorenulls=True).over(earlier).alias("other_day"))
    matched = found.where("asks").join(days.where("other_day is not null"), [*keys, "day"], "left")
    return matched.select(*keys, time, F.coalesce("same_day", "other_day").alias("event")).where("event is not null").select(*keys, time, "event.*")
