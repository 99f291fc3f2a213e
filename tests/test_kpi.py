"""The clients-per-franchise KPI and its reports on small, awkward inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import kpi

CLIENTS = "id_client bigint, country string, continent string"
FRANCHISES = "franchiseID bigint, country string, size string"

# Clients as (id, country, continent) and franchises as (id, country, size),
# with repeated rows, NULL ids, a country under two continents, a NULL
# continent, countries on one side only and a country whose only franchise
# has a NULL id.
EDGE_CLIENTS = [
    (1, "A", "X"), (1, "A", "X"), (2, "A", "X"), (None, "A", "X"), (3, "A", "Y"),
    (4, "B", None), (5, "C", "X"), (6, None, "X"), (7, "E", "X"),
]
EDGE_FRANCHISES = [
    (10, "A", "S"), (10, "A", "S"), (11, "A", "M"), (12, "A", "m"), (13, "B", "S"),
    (14, "D", "L"), (15, None, "S"), (None, "E", None),
]


def frames(spark, clients=EDGE_CLIENTS, franchises=EDGE_FRANCHISES):
    return spark.createDataFrame(clients, CLIENTS), spark.createDataFrame(franchises, FRANCHISES)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_gold_kpi_edge_cases(spark):
    c, f = frames(spark)
    gold = kpi.clients_per_franchise(c, f).select(*kpi.GOLD_COLUMNS)
    assert gold.columns == kpi.GOLD_COLUMNS
    assert rows(gold, *kpi.GOLD_COLUMNS) == sorted(
        [
            (None, "B", 1, 1, 1.0),
            ("X", "A", 2, 3, 0.67),
            ("Y", "A", 1, 3, 0.33),
            ("X", "E", 1, 0, None),
        ],
        key=repr,
    )


def test_gold_kpi_by_size_keeps_case_of_sizes(spark):
    c, f = frames(spark)
    out = kpi.clients_per_franchise(c, f, franchise_group=("size",))
    got = rows(out, "continent", "country", "size", "nb_clients", "nb_franchises", "clients_par_franchise")
    assert ("X", "A", "M", 2, 1, 2.0) in got
    assert ("X", "A", "m", 2, 1, 2.0) in got
    assert ("X", "A", "S", 2, 1, 2.0) in got
    assert ("X", "E", None, 1, 0, None) in got
    assert len(got) == 8


def test_continent_summary_edge_cases(spark):
    c, f = frames(spark)
    out = kpi.continent_summary(c, f)
    assert rows(out, "continent", "nb_clients", "nb_franchises") == sorted(
        [("X", 3, 3), ("Y", 1, 3), (None, 1, 1)], key=repr
    )


def test_rounding_tie_and_chart_labels(spark):
    clients = [(i, "A", "X") for i in range(23)]
    franchises = [(100 + i, "A", "S") for i in range(40)]
    c, f = frames(spark, clients, franchises)
    gold = kpi.clients_per_franchise(c, f)
    assert gold.collect()[0].clients_par_franchise == 0.58
    heights = spark.createDataFrame(
        [("P", 1, 0.25), ("Q", 1, 0.35), ("R", 2, 0.0), ("S", 3, None), ("T", 4, 2.0)],
        "country string, nb_franchises bigint, clients_par_franchise double",
    )
    chart = kpi.chart_series(heights)
    assert rows(chart, "country", "bar_label") == sorted(
        [("P", "0.2"), ("Q", "0.3"), ("R", None), ("T", "2.0")], key=repr
    )


def test_top_rows_rank_order_with_null_group(spark):
    gold = spark.createDataFrame(
        [("X", "B", 1, 1, 1.0), (None, "A", 2, 2, 1.0), ("X", "A", 1, 2, 0.5), ("Y", "C", 9, 1, 9.0)],
        "continent string, country string, nb_clients bigint, nb_franchises bigint, clients_par_franchise double",
    )
    top = kpi.top_rows(gold, kpi.gold_read_order(gold), 3)
    assert [(r["rank"], r.continent, r.country) for r in top.orderBy("rank").collect()] == [
        (1, "Y", "C"), (2, None, "A"), (3, "X", "B")
    ]


def test_value_conflicts_sorted_by_code_point(spark):
    df = spark.createDataFrame(
        [("A", "b"), ("A", "B"), ("A", "é"), ("A", None), ("C", "x"), ("C", "x"), (None, "z"), (None, "y")],
        "country string, continent string",
    )
    out = kpi.value_conflicts(df, "country", "continent", "continents").collect()
    assert [(r.country, r.continents, r.n_rows) for r in out] == [("A", ["B", "b", "é"], 3)]


def join_first(clients, franchises):
    """The KPI computed the long way: distinct counts over the full pair relation."""
    pairs = clients.join(franchises, "country")
    return pairs.groupBy("continent", "country").agg(
        F.count_distinct("id_client").alias("nb_clients"),
        F.count_distinct("franchiseID").alias("nb_franchises"),
    )


ids = st.one_of(st.none(), st.integers(0, 6))
countries = st.one_of(st.none(), st.sampled_from(["A", "B", "a", "A "]))
continents = st.one_of(st.none(), st.sampled_from(["X", "Y"]))


@settings(max_examples=15, deadline=None)
@given(
    clients=st.lists(st.tuples(ids, countries, continents), max_size=12),
    franchises=st.lists(st.tuples(ids, countries, st.sampled_from(["S", "M"])), max_size=8),
)
def test_aggregate_first_equals_join_first(spark, clients, franchises):
    c, f = frames(spark, clients, franchises)
    fast = kpi.clients_per_franchise(c, f)
    slow = join_first(c, f)
    cols = ["continent", "country", "nb_clients", "nb_franchises"]
    assert rows(fast, *cols) == rows(slow, *cols)


def test_gold_plan_never_builds_the_pair_relation(spark):
    c, f = frames(spark)
    plan = kpi.clients_per_franchise(c, f)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
