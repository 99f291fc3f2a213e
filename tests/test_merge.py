"""Keyed merges: the worked example, edge cases, metrics and laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.errors import MergeCardinalityError, MissingColumnError
from strata.operators import merge
from strata.operators.tables import SILVER, TableStore
from strata.plans import sales_feed
from strata.sources import read_feed
from support import data_dir

CLIENTS = "client_id bigint, name string, email string, city string"
KV = "k bigint, v string"

# Clients made up for the test: one is left alone, one comes unchanged, one has
# moved and lost its address, one is new.
TARGET_ROWS = [(10, "Imke", None, "Ghent"), (20, "Joao", "j@shop.test", "Porto"), (30, "Kaja", "k@shop.test", "Oslo")]
SOURCE_ROWS = [(20, "Joao", "j@shop.test", "Porto"), (30, "Kaja", None, "Bergen"), (40, "Lior", "l@shop.test", "Haifa")]


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def seed(store, spark, rows, schema=CLIENTS, table="t"):
    store.write(spark.createDataFrame(rows, schema), SILVER, table)


def test_insert_only_leaves_matched_rows_alone(spark, store):
    seed(store, spark, TARGET_ROWS)
    result = merge.merge_into(store, SILVER, "t", spark.createDataFrame(SOURCE_ROWS, CLIENTS), ["client_id"], update_matched=False)
    assert [r[3] for r in table_rows(store.read(SILVER, "t"))] == ["Ghent", "Porto", "Oslo", "Haifa"]
    assert (result.num_affected_rows, result.num_updated_rows, result.num_deleted_rows, result.num_inserted_rows) == (1, 0, 0, 1)


def test_upsert_replaces_matched_and_inserts_new(spark, store):
    seed(store, spark, TARGET_ROWS)
    result = merge.merge_into(store, SILVER, "t", spark.createDataFrame(SOURCE_ROWS, CLIENTS), ["client_id"])
    assert [r[3] for r in table_rows(store.read(SILVER, "t"))] == ["Ghent", "Porto", "Bergen", "Haifa"]
    assert (result.num_affected_rows, result.num_updated_rows, result.num_deleted_rows, result.num_inserted_rows) == (3, 2, 0, 1)
    metrics = merge.metrics_frame(spark, result).collect()[0].asDict()
    assert metrics == {"num_affected_rows": 3, "num_updated_rows": 2, "num_deleted_rows": 0, "num_inserted_rows": 1}


EDGE_CASES = [
    # name, target, source, insert-only result, upsert result (None: error)
    ("null value", [(1, "a")], [(1, None)], [(1, "a")], [(1, None)]),
    ("null key", [(None, "a")], [(None, "b")], [(None, "a"), (None, "b")], [(None, "a"), (None, "b")]),
    ("repeated source key matched", [(1, "a")], [(1, "b"), (1, "c")], [(1, "a")], None),
    ("repeated source key unmatched", [(1, "a")], [(2, "b"), (2, "c")], [(1, "a"), (2, "b"), (2, "c")], [(1, "a"), (2, "b"), (2, "c")]),
    ("repeated target key", [(1, "a"), (1, "b")], [(1, "c")], [(1, "a"), (1, "b")], [(1, "c"), (1, "c")]),
    ("empty source", [(1, "a")], [], [(1, "a")], [(1, "a")]),
    ("empty target", [], [(1, "b")], [(1, "b")], [(1, "b")]),
]


@pytest.mark.parametrize("name,target,source,insert_only,upsert", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_merge_edge_cases(spark, store, name, target, source, insert_only, upsert):
    seed(store, spark, target, KV, "ins")
    merge.merge_into(store, SILVER, "ins", spark.createDataFrame(source, KV), ["k"], update_matched=False)
    assert table_rows(store.read(SILVER, "ins")) == sorted(insert_only, key=repr)

    seed(store, spark, target, KV, "ups")
    if upsert is None:
        with pytest.raises(MergeCardinalityError):
            merge.merge_into(store, SILVER, "ups", spark.createDataFrame(source, KV), ["k"])
        assert table_rows(store.read(SILVER, "ups")) == sorted(target, key=repr)
    else:
        merge.merge_into(store, SILVER, "ups", spark.createDataFrame(source, KV), ["k"])
        assert table_rows(store.read(SILVER, "ups")) == sorted(upsert, key=repr)


def test_source_columns_match_by_name(spark, store):
    seed(store, spark, TARGET_ROWS)
    reordered = spark.createDataFrame(
        [("Bergen", "Solveig", 77, "solveig@shop.test", "extra")], "city string, name string, client_id bigint, email string, note string"
    )
    merge.merge_into(store, SILVER, "t", reordered, ["client_id"])
    assert (77, "Solveig", "solveig@shop.test", "Bergen") in table_rows(store.read(SILVER, "t"))
    assert store.read(SILVER, "t").columns == ["client_id", "name", "email", "city"]


def test_missing_source_column_fails_and_keeps_target(spark, store):
    seed(store, spark, TARGET_ROWS)
    partial = spark.createDataFrame([(78, "Runar")], "client_id bigint, name string")
    with pytest.raises(MissingColumnError):
        merge.merge_into(store, SILVER, "t", partial, ["client_id"], update_matched=False)
    assert table_rows(store.read(SILVER, "t")) == sorted(TARGET_ROWS, key=repr)


def test_row_outcomes(spark):
    target = spark.createDataFrame(TARGET_ROWS + [(5, "Eve", None, None)], CLIENTS)
    source = spark.createDataFrame(SOURCE_ROWS + [(5, "Eve", None, None)], CLIENTS)
    plan = merge.upsert_plan(target, source, ["client_id"])
    got = {r.client_id: r.outcome for r in plan.collect()}
    assert got == {10: "kept", 20: "unchanged", 30: "updated", 40: "inserted", 5: "unchanged"}


def test_conditional_upsert_keeps_newer_rows(spark, store):
    seed(store, spark, [(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(1, "z"), (2, "c"), (3, "d")], KV)
    merge.merge_into(store, SILVER, "t", source, ["k"], apply_if=lambda t, s: s("v") > t("v"))
    assert table_rows(store.read(SILVER, "t")) == [(1, "z"), (2, "c"), (3, "d")]
    merge.merge_into(store, SILVER, "t", spark.createDataFrame([(1, "b")], KV), ["k"], apply_if=lambda t, s: s("v") > t("v"))
    assert table_rows(store.read(SILVER, "t")) == [(1, "z"), (2, "c"), (3, "d")]


def test_latest_changes_tie_breaks_with_null_lowest(spark):
    changes = spark.createDataFrame(
        [
            (1, "n1", "e1", "Lyon", 1, 10), (1, "n1", "e1", "Paris", 2, 5),
            (2, "n", "e", None, 1, 7), (2, "n", "e", "Nice", 1, 7),
            (3, "b", None, "X", 1, 1), (3, "a", "e", "X", 1, 1),
            (None, "x", None, None, 1, 1), (None, "x", None, None, 1, 1),
        ],
        "client_id bigint, name string, email string, city string, batch_id bigint, changed_at long",
    )
    latest = merge.latest_changes(changes, "client_id", ["batch_id", "changed_at"], ["city", "email", "name"])
    got = sorted(((r.client_id, r.city, r.name) for r in latest.collect()), key=repr)
    assert got == sorted([(1, "Paris", "n1"), (2, "Nice", "n"), (3, "X", "a"), (None, None, "x"), (None, None, "x")], key=repr)


keys = st.one_of(st.none(), st.integers(0, 5))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=10, deadline=None)
@given(
    target=st.lists(st.tuples(st.integers(0, 5), values), max_size=6, unique_by=lambda r: r[0]),
    source=st.lists(st.tuples(keys, values), max_size=6),
)
def test_merge_laws(spark, tmp_path_factory, target, source):
    store = TableStore(spark, root=str(tmp_path_factory.mktemp("laws")), prefix="laws_")
    seed(store, spark, target, KV, "ins")
    before = len(target)
    result = merge.merge_into(store, SILVER, "ins", spark.createDataFrame(source, KV), ["k"], update_matched=False)
    assert store.read(SILVER, "ins").count() == before + result.num_inserted_rows

    unique_source = {}
    for k, v in source:
        if k is not None:
            unique_source[k] = v
    src = spark.createDataFrame(sorted(unique_source.items()), KV)
    seed(store, spark, target, KV, "ups")
    result = merge.merge_into(store, SILVER, "ups", src, ["k"])
    once = table_rows(store.read(SILVER, "ups"))
    assert len(once) == before + result.num_inserted_rows
    merge.merge_into(store, SILVER, "ups", src, ["k"])
    assert table_rows(store.read(SILVER, "ups")) == once


def test_current_sales_folds_deliveries_in_any_order(spark, store):
    feed = read_feed(spark, data_dir("odd"), "sale_records")
    late, early = feed.where("ingested_at >= '2025-10-01'"), feed.where("ingested_at < '2025-10-01'")
    sales_feed.merge_current_sales(store, late)
    sales_feed.merge_current_sales(store, early)
    sales_feed.merge_current_sales(store, late)
    folded = store.read(SILVER, sales_feed.CURRENT_SALES)
    expected = sales_feed.current_sales(feed)
    assert folded.count() == expected.count()
    assert folded.exceptAll(expected).count() == 0 and expected.exceptAll(folded).count() == 0


@pytest.mark.parametrize("name, target, source, insert_only, upsert", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_backfill_gives_the_rows_of_an_upsert(spark, name, target, source, insert_only, upsert):
    if upsert is None:
        return
    t, s = spark.createDataFrame(target, KV), spark.createDataFrame(source, KV)
    plan = merge.backfill_plan(t, s, ["k"])
    assert plan._jdf.queryExecution().executedPlan().toString().count("Join") == 1
    assert table_rows(plan) == table_rows(merge.upsert_plan(t, s, ["k"]))
