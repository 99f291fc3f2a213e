"""Filtering facts through a lookup table, from Python and from SQL.

The lookup's keys for one group are published as a temporary view, and the
filtered facts are defined in SQL over that view with an ``IN (SELECT ...)``
subquery, which Spark plans as a left semi-join: a fact row is kept once
however many lookup rows match it, and NULLs match nothing. The lookup is a
small dimension table, so the planner broadcasts it and the facts are never
shuffled. A second form gathers the keys on the driver and binds them into the
query as literal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.tables import sql_ident, sql_string


def lookup_keys(lookup: DataFrame, group_value: str, key: str = "city", group: str = "continent") -> DataFrame:
    """Keys the lookup lists under ``group_value``; repeated rows stay repeated.

    The group comparison is exact and NULL never matches.
    """
    return lookup.where(F.col(group) == F.lit(group_value)).select(key)


def define_filtered_view(
    spark: SparkSession,
    view: str,
    facts_view: str,
    keys_view: str,
    group_value: str,
    key: str = "city",
    group: str = "continent",
) -> DataFrame:
    """``CREATE OR REPLACE TEMP VIEW view`` over facts whose key is in the keys view.

    Rows must also carry ``group_value`` in ``group``. Both comparisons are
    exact. Returns the view read back by name.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {sql_ident(view)} AS "
        f"SELECT * FROM {sql_ident(facts_view)} "
        f"WHERE {sql_ident(key)} IN (SELECT {sql_ident(key)} FROM {sql_ident(keys_view)}) "
        f"AND {sql_ident(group)} = {sql_string(group_value)}"
    )
    return spark.table(sql_ident(view))


def filter_by_lookup(
    facts: DataFrame, lookup: DataFrame, group_value: str, key: str = "city", group: str = "continent"
) -> DataFrame:
    """The DataFrame form of the filtered view: a semi-join plus an equality filter."""
    keys = lookup_keys(lookup, group_value, key, group)
    return facts.where(F.col(group) == F.lit(group_value)).join(keys, on=key, how="left_semi")


def gather_keys(keys: DataFrame, key: str) -> list:
    """Distinct non-NULL keys of a lookup as a Python list."""
    return [r[0] for r in keys.where(F.col(key).isNotNull()).select(key).distinct().collect()]


def filter_by_values(
    spark: SparkSession,
    facts_view: str,
    values: list,
    group_value: str,
    key: str = "city",
    group: str = "continent",
) -> DataFrame:
    """Facts whose key is one of ``values`` (literals bound into the SQL) and whose group matches.

    Each value is bound to its own named parameter inside an ``IN (...)``
    list, so Spark sees literal values: it evaluates membership against a
    hash set and passes the list to the Parquet reader, which skips row
    groups whose statistics exclude every value.
    """
    args = {f"key_{i}": v for i, v in enumerate(values)}
    args["group_value"] = group_value
    members = ", ".join(f":key_{i}" for i in range(len(values)))
    in_list = f"{sql_ident(key)} IN ({members})" if values else "FALSE"
    return spark.sql(
        f"SELECT * FROM {sql_ident(facts_view)} WHERE {in_list} AND {sql_ident(group)} = :group_value",
        args=args,
    )


def lookup_agreement_by_group(
    facts: DataFrame, lookup: DataFrame, key: str = "city", group: str = "continent", amount: str = "amount"
) -> DataFrame:
    """The lookup filter for every group value at once, counted per group.

    A fact row qualifies for group value g when its group is exactly g and
    its key is one the lookup lists under g. Every non-NULL group value of
    the lookup gets a row, with 0 rows and a NULL total when nothing
    qualifies.
    """
    pairs = lookup.where(F.col(group).isNotNull()).select(key, group).distinct()
    qualifying = facts.join(pairs, on=[key, group], how="left_semi")
    counted = qualifying.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(amount).alias("total_amount")
    )
    groups = lookup.where(F.col(group).isNotNull()).select(group).distinct()
    joined = groups.join(counted, on=group, how="left")
    return joined.select(group, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "total_amount")


def group_contradictions(
    facts: DataFrame, lookup: DataFrame, key: str = "city", group: str = "continent"
) -> DataFrame:
    """Fact rows with a known key whose non-NULL group is none the lookup lists for it."""
    known = lookup.select(key).distinct()
    listed = lookup.where(F.col(group).isNotNull()).select(key, group).distinct()
    return (
        facts.where(F.col(group).isNotNull())
        .join(known, on=key, how="left_semi")
        .join(listed, on=[key, group], how="left_anti")
    )


def unknown_keys(facts: DataFrame, lookup: DataFrame, key: str = "city") -> DataFrame:
    """Key values of the facts (NULL included) that the lookup does not list, with row counts.

    The facts are counted per key value first, so only one row per value
    meets the lookup.
    """
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    known = lookup.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(known, on=key, how="left_anti")


def repeated_lookup_keys(lookup: DataFrame, key: str = "city", attributes: dict[str, str] | None = None) -> DataFrame:
    """Keys listed two or more times, with the number of rows and of distinct attribute values.

    ``attributes`` maps an attribute column to the name of its distinct
    non-NULL count; by default country and continent.
    """
    attributes = attributes or {"country": "n_countries", "continent": "n_continents"}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_distinct(col).alias(name) for col, name in attributes.items()]
    return lookup.groupBy(key).agg(*aggs).where(F.col("n_rows") >= 2)


def near_matches(facts: DataFrame, lookup: DataFrame, key: str = "city", matched: str = "lookup_city") -> DataFrame:
    """Key values of the facts that the lookup lacks exactly but lists up to case and outer spaces.

    One row per (fact value, lookup value) pair that agree after trimming
    spaces and lower-casing, with the number of fact rows carrying the value.
    These are the rows an exact lookup filter drops only because of how the
    text was typed. The facts are counted per value before any join.
    """
    per_value = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    known = lookup.where(F.col(key).isNotNull()).select(key).distinct()
    unknown = per_value.join(known, on=key, how="left_anti")
    listed = (
        lookup.where(F.col(key).isNotNull())
        .select(F.col(key).alias(matched), F.lower(F.trim(F.col(key))).alias("_folded"))
        .distinct()
    )
    folded = unknown.withColumn("_folded", F.lower(F.trim(F.col(key))))
    return folded.join(listed, on="_folded", how="inner").select(key, matched, "n_rows")
