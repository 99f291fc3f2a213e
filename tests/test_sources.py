"""Feeds are read against their declared schema; a mismatch fails before any write."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.errors import MissingColumnError, SchemaMismatchError
from strata.operators.conform import conform
from strata.plans import medallion, sales_feed
from strata.sources import read_declared, read_feed
from support import data_dir


def test_read_feed_keeps_declared_order(spark):
    df = read_feed(spark, data_dir("sf0.001"), "franchise_feed")
    assert df.columns == [
        "franchiseID", "name", "city", "district", "country", "size", "longitude", "latitude", "opened_at"
    ]


def test_wrong_source_is_rejected_before_writing(spark, store, tmp_path):
    folder = tmp_path / "feeds"
    folder.mkdir()
    # A sales feed whose amount column has the wrong type.
    sales = read_feed(spark, data_dir("sf0.001"), "sale_records")
    sales.withColumn("amount", sales.amount.cast("string")).write.parquet(str(folder / "sale_records.parquet"))
    shutil.copy(f"{data_dir('sf0.001')}/customer_feed.parquet", folder / "customer_feed.parquet")
    with pytest.raises(SchemaMismatchError):
        sales_feed.sales_bronze_ingest(spark, str(folder), store)
    assert not store.exists("bronze", sales_feed.BRONZE_SALES)


def test_conform_fails_on_missing_column(spark):
    df = spark.createDataFrame([(1, "a")], "customerID long, first_name string")
    with pytest.raises(MissingColumnError):
        conform(df, medallion.CLIENT_COLUMNS, medallion.CLIENT_RENAMES)
    with pytest.raises(MissingColumnError):
        conform(df, ["first_name"], {"customerId": "id_client"})
    assert conform(df, ["customerID"], {"customerID": "id_client"}).columns == ["id_client"]


def test_medallion_refresh_is_repeatable(spark, store):
    folder = data_dir("sf0.001")
    first = sorted((tuple(r) for r in medallion.medallion_refresh(spark, folder, store).collect()), key=repr)
    second = sorted((tuple(r) for r in medallion.medallion_refresh(spark, folder, store).collect()), key=repr)
    assert first == second and len(first) > 0
    for layer, table in [
        ("bronze", medallion.BRONZE_CUSTOMERS), ("bronze", medallion.BRONZE_FRANCHISES),
        ("silver", medallion.SILVER_CLIENTS), ("silver", medallion.SILVER_FRANCHISES), ("gold", medallion.GOLD_KPI),
    ]:
        assert store.exists(layer, table)


def test_gold_table_scans_in_reading_order(spark, store):
    gold = medallion.medallion_refresh(spark, data_dir("sf0.01"), store)
    ratios = [r.clients_par_franchise for r in gold.collect()]
    rated = [r for r in ratios if r is not None]
    assert rated == sorted(rated, reverse=True)
    assert all(r is None for r in ratios[len(rated):])


def test_changed_file_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "geo.parquet")
    pq.write_table(pa.table({"city": ["a"], "country": ["b"], "continent": ["c"]}), path)
    declared = "city string, country string, continent string"
    assert read_declared(spark, path, declared).count() == 1
    assert read_declared(spark, path, declared).count() == 1
    pq.write_table(pa.table({"city": ["a", "b"], "country": [1, 2], "continent": ["c", "d"]}), path)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, declared)
