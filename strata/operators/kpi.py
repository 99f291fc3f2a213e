"""Client and franchise KPIs over two tables related by a shared key.

The KPI is defined over the join of every client row with every franchise row
of the same country. That join grows as clients x franchises on a key with
few values (and one country may hold a large share of both), so the
functions here never build it: they count each side per group first and join
the small per-group results. The counts equal those of the join because the
client count of a group only depends on the client rows of the group, and the
franchise count of a country only on the franchise rows of that country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import accurate_mean, one_decimal_label, ratio_half_up
from strata.operators.conform import require_columns

GOLD_COLUMNS = ["continent", "country", "nb_clients", "nb_franchises", "clients_par_franchise"]

# Rows of one key value that are paired together. Runs of so few franchise ids
# repeat within the reach of Parquet's compression; full parts hold a multiple
# of 8, as ids are packed in eights and repeats must start at the same bit.
CLIENTS_IN_PART = 32_768
FRANCHISES_IN_PART = 512


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-NULL values, with a standard error under 2 %.

    The sketch of a small group is a short list, so many small groups cost
    little, unlike one of fixed size per group.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), F.lit(12)))


def _distinct(col: str, approx: bool) -> Column:
    return approx_distinct(col) if approx else F.count_distinct(F.col(col))


def pair_by_key(clients: DataFrame, franchises: DataFrame, key: str = "country") -> DataFrame:
    """Every client row paired with every franchise row of equal, non-NULL ``key``.

    Columns: the key, then the client's columns, then the franchise's.
    Repeated rows multiply. This is the relation the KPI is defined over;
    its size is the product of the two sides per key value. The key has few
    values and one may hold a large share of both sides, so the rows of a key
    are dealt into parts, and every part of its clients meets every part of its
    franchises on its own. That spreads the pairs of a large key over many
    tasks. It also keeps stored pairs small: client after client repeats the
    same short run of franchises, which compresses well, while a run of all
    franchises of a large key would not.
    """
    require_columns(clients, [key])
    require_columns(franchises, [key])
    parts = _part_counts(clients, key, CLIENTS_IN_PART, "_client_parts").join(
        _part_counts(franchises, key, FRANCHISES_IN_PART, "_franchise_parts"), on=key
    )
    # By content, so that a task that runs again deals its rows as before.
    client_part = F.pmod(F.xxhash64(*clients.columns), F.col("_client_parts")).cast("int")
    place = F.row_number().over(Window.partitionBy(key).orderBy(*franchises.columns)) - 1
    dealt_clients = clients.join(F.broadcast(parts), on=key).select(
        *clients.columns, client_part.alias("_client_part"), _each_part("_franchise_parts").alias("_franchise_part")
    )
    dealt_franchises = (
        franchises.where(F.col(key).isNotNull())
        .withColumn("_franchise_part", F.floor(place / FRANCHISES_IN_PART).cast("int"))
        .join(F.broadcast(parts), on=key)
        .select(*franchises.columns, "_franchise_part", _each_part("_client_parts").alias("_client_part"))
    )
    # A broadcast join would pair each client with all parts before the next client.
    pairs = dealt_clients.join(dealt_franchises.hint("merge"), on=[key, "_client_part", "_franchise_part"])
    return pairs.drop("_client_part", "_franchise_part")


def _part_counts(rows: DataFrame, key: str, most: int, name: str) -> DataFrame:
    """For each non-NULL ``key``, the number of parts of about ``most`` rows."""
    known = rows.where(F.col(key).isNotNull())
    return known.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))


def _each_part(count: str) -> Column:
    """One row for each part from 0 up to ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def clients_per_franchise(
    clients: DataFrame,
    franchises: DataFrame,
    key: str = "country",
    client_group: tuple[str, ...] = ("continent",),
    franchise_group: tuple[str, ...] = (),
    client_id: str = "id_client",
    franchise_id: str = "franchiseID",
    approx: bool = False,
) -> DataFrame:
    """Distinct clients, distinct franchises and their ratio per group.

    One row per (client_group..., key, franchise_group...) present among the
    client-franchise pairs of equal, non-NULL ``key``. ``nb_clients`` counts
    distinct non-NULL client ids of the group's client rows, ``nb_franchises``
    distinct non-NULL franchise ids of the key's (and franchise group's)
    franchise rows, and ``clients_par_franchise`` is their ratio rounded half
    up to two decimals, NULL when there is no franchise id. NULL group values
    form their own groups; key equality is exact.

    With ``approx`` the distinct counts are HyperLogLog estimates.
    """
    require_columns(clients, [key, client_id, *client_group])
    require_columns(franchises, [key, franchise_id, *franchise_group])
    client_side = (
        clients.where(F.col(key).isNotNull())
        .groupBy(*client_group, key)
        .agg(_distinct(client_id, approx).alias("nb_clients"))
    )
    franchise_side = (
        franchises.where(F.col(key).isNotNull())
        .groupBy(key, *franchise_group)
        .agg(_distinct(franchise_id, approx).alias("nb_franchises"))
    )
    joined = client_side.join(franchise_side, on=key, how="inner")
    return joined.select(
        *client_group,
        key,
        *franchise_group,
        "nb_clients",
        "nb_franchises",
        ratio_half_up("nb_clients", "nb_franchises").alias("clients_par_franchise"),
    )


def gold_read_order(gold: DataFrame) -> list[Column]:
    """The order the gold table is meant to be read in: most clients per franchise first."""
    return [
        F.col("clients_par_franchise").desc_nulls_last(),
        F.col("continent").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
    ]


def top_rows(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank 1..n.

    The limit is applied first (a top-n per partition, then one merge of at
    most n rows per partition), so the ranking window only sees n rows.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank, *df.columns)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their rank.

    Spark pushes the rank limit below the shuffle (a per-partition group
    limit), so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def chart_series(gold: DataFrame) -> DataFrame:
    """Data behind a bar chart of clients per franchise, one bar per country and franchise count.

    Rows without a ratio are dropped. ``bar_height`` is the mean ratio of the
    (country, nb_franchises) rows, so a country under several continents gives
    one bar; it is computed order-independently (``accurate_mean``), since
    the label of a mean next to a rounding boundary must not depend on how
    the rows were partitioned. ``bar_label`` is the height with one decimal,
    only for positive heights.
    """
    bars = (
        gold.where(F.col("clients_par_franchise").isNotNull())
        .groupBy("country", "nb_franchises")
        .agg(accurate_mean("clients_par_franchise").alias("bar_height"))
    )
    return bars.select("country", "nb_franchises", "bar_height", one_decimal_label("bar_height").alias("bar_label"))


def keys_missing_on_other_side(
    df: DataFrame, other: DataFrame, key: str, id_col: str, count_name: str
) -> DataFrame:
    """Non-NULL ``key`` values of ``df`` that equal no ``key`` of ``other``.

    Counted per value first (distinct non-NULL ids and rows), then anti-joined
    against the other side's distinct keys, both small.
    """
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(id_col).alias(count_name), F.count(F.lit(1)).alias("n_rows"))
    )
    other_keys = other.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(other_keys, on=key, how="left_anti")


def group_counts(df: DataFrame, group: list[str], id_col: str, count_name: str) -> DataFrame:
    """Distinct non-NULL ids and rows per group; NULL group values form groups."""
    return df.groupBy(*group).agg(
        F.count_distinct(id_col).alias(count_name), F.count(F.lit(1)).alias("n_rows")
    )


def value_conflicts(df: DataFrame, key: str, value: str, values_name: str) -> DataFrame:
    """Non-NULL keys whose rows carry two or more distinct non-NULL values.

    ``values_name`` holds those values once each, sorted by code point;
    ``n_rows`` counts the key's rows with a non-NULL value.
    """
    per_key = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(value)).alias(values_name), F.count(F.lit(1)).alias("n_rows"))
    )
    return per_key.where(F.size(values_name) >= 2)


def continent_summary(
    clients: DataFrame,
    franchises: DataFrame,
    key: str = "country",
    group: str = "continent",
    client_id: str = "id_client",
    franchise_id: str = "franchiseID",
) -> DataFrame:
    """Distinct clients and franchises per client ``group`` over countries on both sides.

    Clients count when their non-NULL country has a franchise row; franchises
    count for every group that has a client row in their country, so a
    country under two groups counts its franchises in both.
    """
    franchise_keys = franchises.where(F.col(key).isNotNull()).select(key).distinct()
    matched = clients.where(F.col(key).isNotNull()).join(franchise_keys, on=key, how="left_semi")
    client_counts = matched.groupBy(group).agg(F.count_distinct(client_id).alias("nb_clients"))
    group_keys = matched.select(group, key).distinct()
    franchise_counts = (
        franchises.join(group_keys, on=key, how="inner")
        .groupBy(group)
        .agg(F.count_distinct(franchise_id).alias("nb_franchises"))
    )
    joined = client_counts.alias("c").join(
        franchise_counts.alias("f"), F.col(f"c.{group}").eqNullSafe(F.col(f"f.{group}")), "left"
    )
    return joined.select(
        F.col(f"c.{group}").alias(group),
        F.col("c.nb_clients").alias("nb_clients"),
        F.coalesce(F.col("f.nb_franchises"), F.lit(0)).alias("nb_franchises"),
    )
