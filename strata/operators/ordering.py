"""Numbering the rows of a table in sorted order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root, run_id

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def with_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` in ascending order, NULL first, with each row's ``position`` from 1 on.

    The sorted rows are written once. Only the row count of each partition is
    then needed to turn places inside partitions into places in the table.
    """
    path = f"{checkpoint_root(df.sparkSession)}/strata/ordered-{run_id()}"
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", _ROW_BITS))
    before, starts = 0, []
    for part, count in sorted(rows.groupBy("_part").count().collect()):
        starts.append((part, before))
        before += count
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part bigint, _before bigint"))
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return rows.join(offsets, "_part").select(place.alias("position"), *df.columns).orderBy("position")


def quintile(df: DataFrame, value: str) -> Column:
    """Score of a whole number from 1 to 5: 1 plus the fifths of all rows with a lower value.

    The value, never NULL, is compared with the four that stand at the fifths
    of the sorted table, so equal values have equal scores.
    """
    rows = df.count()
    fifths = [-(-k * rows // 5) for k in range(1, 5)]
    found = {r.position: r[value] for r in with_positions(df.select(value), [value]).where(F.col("position").isin(fifths)).collect()}
    return sum(((F.col(value) > found[place]).cast("int") for place in fifths if place in found), F.lit(1))
