"""A filter of fixed size for rows whose key may be among many wanted ones.

Rows that cannot match are dropped before they are shuffled for an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 MB, whatever the number of keys. More keys only let more other rows through.
BITS = 1 << 24


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def mark_possible(rows: DataFrame, key: str, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``: true if ``key`` is a ``key`` of ``wanted``, and for a few others."""
    slot = _slot(F.col(key))
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    position = F.bitmap_bit_position(slot)
    # One byte of the bitmap as a number, by way of its two hexadecimal digits.
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) > 0, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left")
    return marked.select(*rows.columns, is_set.alias(name))


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is a ``key`` of ``wanted``, and a few others."""
    return mark_possible(rows, key, wanted, "_possible").where("_possible").drop("_possible")
