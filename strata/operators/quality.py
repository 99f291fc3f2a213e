"""Data quality steps: required-value checks, repeated keys and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import missing_reason
from strata.operators.conform import require_columns


def with_missing_reason(df: DataFrame, required: list[str], reason: str = "reason") -> DataFrame:
    """Add ``reason``: the required columns that are NULL, comma-joined, in order.

    The value is NULL for a row that has every required value.
    """
    require_columns(df, required)
    r = missing_reason(required)
    return df.withColumn(reason, F.when(r != "", r))


def quarantined_rows(df: DataFrame, required: list[str], reason: str = "reason") -> DataFrame:
    """Rows missing at least one required value, with the reason appended."""
    return with_missing_reason(df, required, reason).where(F.col(reason).isNotNull())


def key_problems(df: DataFrame, key: str, group: str, reason: str = "reason") -> DataFrame:
    """Label rows whose key cannot be merged safely; other rows get NULL.

    'null_key' for a NULL ``key``; 'repeated_key' for a key that occurs in two
    or more rows of the same ``group``. The repeated keys are found by a
    grouped count (combined map-side, so a hot key costs one row per task)
    and joined back on (group, key); a small result is broadcast by the
    adaptive planner at run time.
    """
    require_columns(df, [key, group])
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(group, key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(group, key, F.lit(True).alias("_repeated"))
    )
    labelled = df.join(repeated, [group, key], "left")
    label = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_repeated"), F.lit("repeated_key"))
    )
    return labelled.select(*[F.col(c) for c in df.columns], label.alias(reason))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: total rows, NULL count and exact distinct non-NULL count.

    All counts come from a single aggregation; Spark evaluates the several
    distinct counts together by expanding each row once per column and
    shuffling on (column, value), with map-side combining.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("n_rows"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("n_null"),
                F.col(f"_nd{i}").alias("n_distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return totals.select(F.inline(entries))
