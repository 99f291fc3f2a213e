"""Bounded training samples that are equal on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, wanted: int, *columns: str) -> DataFrame:
    """The ``wanted`` rows with the lowest hashes of ``columns``; all rows, if there are fewer.

    Only about four times as many rows as wanted are sorted, however many
    tasks read the table.
    """
    size = rows.count()
    hashed = F.xxhash64(*columns)
    place = hashed.cast("double") / 2.0**64 + 0.5
    return rows.where(place * size < 4 * wanted).orderBy(hashed).limit(wanted)
