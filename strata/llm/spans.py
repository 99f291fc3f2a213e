"""Positions of pattern matches in texts, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern: start and end in characters, end exclusive, and the matched text.

    Matches are leftmost and don't overlap. What lies between them is taken
    from a split by the same pattern, and the lengths add up to the positions.
    """
    pattern = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.filter(
        F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
        lambda part: part["value"].isNotNull(),
    )
    start = lambda acc, part: acc["at"] + part["gap"]
    end = lambda acc, part: start(acc, part) + F.length(part["value"])
    spans = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda acc, part: F.struct(
            end(acc, part).alias("at"),
            F.concat(
                acc["spans"],
                F.array(F.struct(start(acc, part).alias("start"), end(acc, part).alias("end"), part["value"].alias("value"))),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(F.rlike(text, pattern), spans).otherwise(F.array().cast(_SPAN))
