"""Erasing inactive customers: counts as SQL states them, and runs that stop partway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.tables import BRONZE, GOLD, SILVER
from strata.plans import erasure, medallion, sales_feed
from support import assert_same_rows, data_dir, normalized


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_report_matches_sql_and_no_table_names_the_erased(spark, store, data_set):
    folder = data_dir(data_set)
    assert_same_rows(erasure.customer_erasure(spark, folder, store), erasure.CUSTOMER_ERASURE_SQL, folder)
    active = {r[0] for r in erasure.active_customers(store, erasure.INACTIVE_SINCE).collect()}
    for layer, table, key in [*erasure.CUSTOMER_TABLES.values(), *erasure.SALES_TABLES.values()]:
        left = {r[0] for r in store.read(layer, table).select(key).distinct().collect()} - {None}
        assert left <= active
    # Apart from the ids, the sales are those of the feed.
    sales = spark.read.parquet(f"{folder}/sale_records.parquet").drop("customerID")
    assert normalized(store.read(BRONZE, sales_feed.BRONZE_SALES).drop("customerID").collect()) == normalized(sales.collect())
    clients, franchises = (store.read(SILVER, t) for t in (medallion.SILVER_CLIENTS, medallion.SILVER_FRANCHISES))
    expected = medallion.gold_kpi_frame(clients, franchises)
    assert normalized(store.read(GOLD, medallion.GOLD_KPI).collect()) == normalized(expected.collect())


def test_a_second_run_completes_a_stopped_one(spark, store, monkeypatch):
    folder = data_dir("sf0.001")
    clean = erasure.customer_erasure(spark, folder, store).collect()
    medallion.silver_clients(spark, folder, store)
    sales_feed.sales_bronze_ingest(spark, folder, store)
    sales_feed.sales_latest_version(spark, folder, store)
    write, written = store.write, []

    def stop_at_third(*args, **kwargs):
        if len(written) == 2:
            raise InterruptedError
        written.append(write(*args, **kwargs))

    monkeypatch.setattr(store, "write", stop_at_third)
    with pytest.raises(InterruptedError):
        erasure.erase_inactive(store, erasure.INACTIVE_SINCE)
    monkeypatch.undo()
    again = {r.table_name: r for r in erasure.erase_inactive(store, erasure.INACTIVE_SINCE).collect()}
    assert {r.table_name: r.n_rows for r in clean} == {name: r.n_rows for name, r in again.items()}
    assert again["bronze_customers"].n_removed == 0  # done before the stop
    assert again["silver_sales"].n_anonymized == next(r.n_anonymized for r in clean if r.table_name == "silver_sales") > 0
    assert store.read(SILVER, sales_feed.CURRENT_SALES).where(F.col("customerID").isNotNull()).count() > 0


def _rows_shuffled(plan) -> int:
    """Rows written by the shuffles of a plan that has run."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _rows_shuffled(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _rows_shuffled(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    children = plan.children()
    return own + sum(_rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_rows_of_active_customers_are_not_shuffled(spark, store, monkeypatch):
    """Where the ids are too many to broadcast, the join still moves only the rows that may change."""
    folder = data_dir("sf0.01")
    medallion.silver_clients(spark, folder, store)
    sales_feed.sales_bronze_ingest(spark, folder, store)
    sales_feed.sales_latest_version(spark, folder, store)
    write, shuffled = store.write, []

    def counted(table, *args, **kwargs):
        rows = len(table.collect())
        shuffled.append(_rows_shuffled(table._jdf.queryExecution().executedPlan()) / rows)
        return write(table, *args, **kwargs)

    monkeypatch.setattr(store, "write", counted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = erasure.erase_inactive(store, erasure.INACTIVE_SINCE).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all(r.n_removed + r.n_anonymized > 0 for r in report)
    assert len(shuffled) == 4 and max(shuffled) < 0.25
