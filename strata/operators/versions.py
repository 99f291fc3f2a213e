"""Picking versions of keyed rows: exact copies, latest and first deliveries.

All three are grouped aggregations with map-side combining, not window
functions: a key with millions of copies collapses to one row per task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.conform import require_columns


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing all columns; two NULLs are equal."""
    return df.dropDuplicates()


def _pick(df: DataFrame, keys: list[str], order: list[str], largest: bool) -> DataFrame:
    require_columns(df, keys + order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    # Struct comparison orders by the fields in turn, NULL lowest; putting the
    # ordering columns first and every other column after makes the choice
    # deterministic even between rows that tie on the ordering columns.
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    pick = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(pick.alias("_row"))
    return picked.select(*[F.col(k) for k in keys], "_row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key, the row that is greatest by ``order`` (then by the other columns)."""
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key, the row that is smallest by ``order`` (then by the other columns)."""
    return _pick(df, keys, order, largest=False)


def latest_non_null_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``latest_per_key`` over rows with a non-NULL ``key``; NULL-key rows are dropped."""
    return latest_per_key(df.where(F.col(key).isNotNull()), [key], order)
