"""As-of lookups: the version of a record that was valid when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import utc_date


def with_value_as_of(events: DataFrame, at: str, versions: DataFrame, since: str, key: str, value: str, name: str) -> DataFrame:
    """Each event with the ``value`` that its ``key`` had at the time ``at``, as column ``name``.

    Versions hold from their time ``since`` until the next one of the same key.
    An event before the first version gets the first one's value; a key
    without versions gets NULL. Versions of one key and time are copies.
    Events have a non-NULL key, and keep their columns and their number.

    Events and versions are put in order together, a day of a key at a time,
    so no event is paired with several versions and a busy key is spread
    over its days. What a day starts with is looked up in a second, small
    table with one row per key and day.
    """
    version = F.struct(F.col(since).alias("since"), F.col(value).alias("value"))
    changes = versions.where(F.col(key).isNotNull()).select(key, utc_date(since).alias("_day"), F.col(since).alias("_at"), version.alias("_version"))
    happened = events.withColumns({"_day": utc_date(at), "_at": F.col(at), "_event": F.lit(True)})

    # A version counts from its own moment on, so it comes before events at the same time.
    within_day = Window.partitionBy(key, "_day").orderBy("_at", F.col("_event").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ordered = happened.unionByName(changes, allowMissingColumns=True).withColumn("_latest", F.last("_version", ignorenulls=True).over(within_day))

    days = changes.groupBy(key, "_day").agg(F.max("_version").alias("_last"), F.min("_version").alias("_first"))
    days = happened.select(key, "_day").distinct().unionByName(days, allowMissingColumns=True)
    days = days.groupBy(key, "_day").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    per_key = Window.partitionBy(key)
    before = F.last("_last", ignorenulls=True).over(per_key.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    start = days.select(key, "_day", F.coalesce(before, F.min("_first").over(per_key)).alias("_start"))

    found = ordered.where("_event").join(start, [key, "_day"], "left")
    return found.select(*events.columns, F.coalesce("_latest", "_start")["value"].alias(name))
