"""Tables in key buckets: merges write only what they touch, and versions outlive the session."""

from __future__ import annotations

import pytest

from strata.errors import MergeCardinalityError
from strata.operators.keyed_table import KeyedTable
from strata.operators.tables import SILVER
from strata.plans import client_merges
from support import assert_same_rows, data_dir, duckdb_rows
from test_merge import CLIENTS, EDGE_CASES, KV, SOURCE_ROWS, TARGET_ROWS, table_rows


def table(store, spark, rows, schema=CLIENTS, name="clients"):
    made = KeyedTable(store, SILVER, name, [schema.split()[0]], restart=True)
    made.overwrite(spark.createDataFrame(rows, schema))
    return made


@pytest.mark.parametrize("case,target,source,insert_only,upsert", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, store, case, target, source, insert_only, upsert):
    changes = spark.createDataFrame(source, KV)
    added = table(store, spark, target, KV)
    added.merge(changes, update_matched=False)
    assert table_rows(added.read()) == table_rows(store.read(SILVER, "clients")) == sorted(insert_only, key=repr)
    merged = table(store, spark, target, KV)
    if upsert is None:
        with pytest.raises(MergeCardinalityError):
            merged.merge(changes)
        upsert = target
    else:
        merged.merge(changes)
    assert table_rows(merged.read()) == table_rows(store.read(SILVER, "clients")) == sorted(upsert, key=repr)


def test_an_upsert_of_one_row_writes_one_bucket(spark, store):
    clients = table(store, spark, [(i, f"v{i}") for i in range(500)], KV)
    before = clients.current.folders
    assert len(before) == clients.current.buckets > 1
    reader = clients.read()
    clients.merge(spark.createDataFrame([(7, "new")], KV))
    changed = [b for b, folders in clients.current.folders.items() if folders != before[b]]
    assert len(changed) == 1 and len(clients.current.folders[changed[0]]) == 1
    assert clients.read().where("k = 7").first().v == "new" and clients.read().count() == 500
    assert reader.where("k = 7").first().v == "v7"  # a reader of the old version keeps it


def test_the_log_keeps_what_each_change_did(spark, store):
    clients = table(store, spark, TARGET_ROWS)
    source = spark.createDataFrame(SOURCE_ROWS, CLIENTS)
    clients.merge(source, update_matched=False)
    clients.merge(source)
    assert sorted(tuple(r) for r in clients.log().collect()) == [
        (0, "overwrite", 3, None, None, None, None), (1, "insert_only", 4, 1, 0, 0, 1), (2, "upsert", 4, 3, 3, 0, 0)
    ]
    assert store.read(SILVER, "clients_log").count() == 3


def test_many_small_inserts_do_not_pile_up_folders(spark, store, monkeypatch):
    monkeypatch.setattr("strata.operators.keyed_table.MAX_FOLDERS", 2)
    monkeypatch.setattr("strata.operators.keyed_table.LEAST_BUCKETS", 1)
    monkeypatch.setattr("strata.operators.keyed_table.MOST_BUCKETS", 1)
    clients = KeyedTable(store, SILVER, "few", ["k"])
    clients.overwrite(spark.createDataFrame([(0, "a")], KV))
    for i in range(1, 6):
        clients.merge(spark.createDataFrame([(i, "a"), (0, "b")], KV), update_matched=False)
        assert len(clients.current.folders[0]) <= 2
    assert table_rows(clients.read()) == [(i, "a") for i in range(6)]


def test_another_session_finds_and_merges_the_table(spark, store):
    table(store, spark, TARGET_ROWS).merge(spark.createDataFrame(SOURCE_ROWS, CLIENTS), step="first")
    spark.sql(f"DROP VIEW {store.name(SILVER, 'clients')}")  # as if the catalog had been in memory only
    found = KeyedTable(store, SILVER, "clients", ["client_id"])
    assert found.steps == {"first"} and store.read(SILVER, "clients").count() == 4
    found.merge(spark.createDataFrame([(99, "Mio", None, None)], CLIENTS))
    assert store.read(SILVER, "clients").count() == 5 and found.current.version == 2


def test_a_change_that_stopped_before_its_log_row_never_happened(spark, store, monkeypatch):
    clients = table(store, spark, TARGET_ROWS)
    monkeypatch.setattr(KeyedTable, "_commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        clients.merge(spark.createDataFrame(SOURCE_ROWS, CLIENTS))
    monkeypatch.undo()
    again = KeyedTable(store, SILVER, "clients", ["client_id"])
    assert table_rows(again.read()) == table_rows(store.read(SILVER, "clients")) == sorted(TARGET_ROWS, key=repr)
    assert again.merge(spark.createDataFrame(SOURCE_ROWS, CLIENTS)).num_affected_rows == 3


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_scenario_log(spark, store, data_set):
    """Seeded, merged, reset and upserted: one log row each, but none for an upsert that is refused."""
    folder = data_dir(data_set)
    refused = duckdb_rows(f"SELECT * FROM ({client_merges.MERGE_CARDINALITY_CHECK_SQL}) c WHERE batch_id = 1", folder)[1]
    expected = f"SELECT * FROM ({client_merges.MERGE_TABLE_HISTORY_SQL}) l WHERE version < {3 if refused else 4}"
    for _ in range(2):  # every run starts anew
        assert_same_rows(client_merges.merge_table_history(spark, folder, store), expected, folder)
    table = KeyedTable(store, SILVER, client_merges.SCENARIO_TARGET, ["client_id"])
    assert_same_rows(table.read(), client_merges.MERGE_TABLE_RESET_SQL if refused else client_merges.MERGE_UPSERT_SQL, folder)


def test_every_merge_job_leaves_its_counts(spark, store):
    client_merges.merge_latest_change_upsert(spark, data_dir("odd"), store)
    last = store.read(SILVER, f"{client_merges.TARGET}_log").orderBy("version", ascending=False).first()
    assert last.operation == "upsert" and last.num_affected_rows == last.num_updated_rows + last.num_inserted_rows > 0


def test_merged_clients_come_in_key_order(spark, store):
    found = client_merges.merged_clients_in_key_order(spark, data_dir("odd"), store).collect()
    lowest_null = lambda row: [(value is not None, value or "") for value in row[2:]]
    assert [row.position for row in found] == list(range(1, len(found) + 1))
    assert found == sorted(found, key=lambda row: (row.client_id is not None, row.client_id or 0, lowest_null(row)))
