"""Version history of keyed rows built from a seed table and ordered change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cols_equal_null_safe
from strata.operators.versions import latest_per_key


def change_history(
    seed: DataFrame,
    changes: DataFrame,
    key: str,
    values: list[str],
    batch_col: str,
    time_col: str,
    tie_break: list[str],
) -> DataFrame:
    """One row per version of each non-NULL key, with its validity interval (a type 2 history).

    The seed rows are the first versions (no batch, no start time). Each
    batch contributes at most one change per key, the latest by ``time_col``
    then ``tie_break`` (NULL lowest), as an ordered upsert would apply it. A
    change becomes a new version only when one of ``values`` differs from the
    key's previous version (two NULLs are equal). ``valid_to`` is the start
    of the next version, NULL for the current one. NULL keys have no history.

    The batches are reduced by a grouped aggregation first (map-side
    combined), so the window that orders a key's versions sees at most one
    row per batch for it, however many raw changes a hot key has.
    """
    seed_versions = seed.where(F.col(key).isNotNull()).select(
        key, *values, F.lit(None).cast("bigint").alias(batch_col), F.lit(None).cast("timestamp").alias(time_col)
    )
    per_batch = latest_per_key(
        changes.where(F.col(key).isNotNull()).select(key, *values, batch_col, time_col),
        [batch_col, key],
        [time_col, *tie_break],
    ).select(key, *values, batch_col, time_col)
    versions = seed_versions.unionByName(per_batch)

    order = Window.partitionBy(key).orderBy(F.col(batch_col).asc_nulls_first(), F.col(time_col).asc_nulls_first())
    previous = [F.lag(v).over(order).alias(f"_prev_{v}") for v in values]
    marked = versions.select("*", *previous, F.row_number().over(order).alias("_n"))
    same_as_previous = cols_equal_null_safe([(F.col(v), F.col(f"_prev_{v}")) for v in values])
    kept = marked.where((F.col("_n") == 1) | ~same_as_previous).select(key, *values, batch_col, time_col)

    valid_to = F.lead(time_col).over(order)
    return kept.select(
        key,
        *values,
        batch_col,
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
