"""Forecasts of daily demand from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import utc_date

# Half a year evens out chance, and whole weeks hold every weekday equally often.
WEEKS = 26


def daily_demand(sales: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Expected units per franchise for ``days`` days from ``first_day`` on.

    A franchise's mean units per day over the last ``WEEKS`` weeks, or since
    its first sale if that is later, times the weekday's share in the sales of
    all franchises. Franchises without sales in that time are expected to
    sell nothing.
    """
    start = F.lit(first_day)
    day = utc_date("sold_at")
    sold = sales.groupBy("franchiseID", day.alias("day")).agg(F.sum("quantity").alias("units"))
    recent = (F.col("day") >= F.date_sub(start, 7 * WEEKS)) & (F.col("day") < start)
    open_days = F.least(F.lit(7 * WEEKS), F.greatest(F.lit(7), F.date_diff(start, F.min("day"))))
    means = sold.groupBy("franchiseID").agg((F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / open_days).alias("mean"))
    weekdays = sold.where(recent).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("of_day"))
    total = weekdays.agg(F.sum("of_day").alias("of_week"))
    shares = weekdays.join(F.broadcast(total)).select("weekday", F.try_divide(7 * F.col("of_day"), "of_week").alias("share"))
    ahead = means.withColumn("sale_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    ahead = ahead.withColumn("weekday", F.weekday("sale_date")).join(F.broadcast(shares), "weekday", "left")
    expected = F.greatest(F.col("mean") * F.coalesce("share", F.lit(0.0)), F.lit(0.0))
    return ahead.select("franchiseID", "sale_date", expected.alias("forecast_units"))
