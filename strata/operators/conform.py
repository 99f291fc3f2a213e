"""Conforming a bronze table into silver: choose columns, apply standard names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import MissingColumnError


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Raise ``MissingColumnError`` unless ``df`` has every column named."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s) {missing}; it has {df.columns}")


def conform(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in that order, renaming some of them.

    Values are not touched: no row is dropped, deduplicated, trimmed or cast.
    Unlike ``withColumnRenamed``, a missing column (kept or renamed) is an
    error rather than a silent no-op.
    """
    renames = renames or {}
    require_columns(df, list(columns) + [c for c in renames if c not in columns])
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])
