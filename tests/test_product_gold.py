"""Daily sales per product from the streamed feed: corrections, any file order, stops and replaced files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from strata.plans import sales_feed
from strata.sources import read_feed
from strata.sources.schemas import SALE_RECORDS
from strata.streaming import product_gold, sales_streams
from support import assert_same_rows, data_dir, normalized
from test_restarts import forget_last_commit, split_feed, stage

UTC = dt.timezone.utc


def sale(sale_id: int, product: str, quantity: int, amount: int | None, day: int, arrived: int):
    """A sale made up for the test, sold and delivered on days of March 2026."""
    at = lambda d: dt.datetime(2026, 3, d, 12, tzinfo=UTC)
    return (sale_id, None, 1, "Ghent", "EU", product, quantity, amount, "card", at(day), at(arrived))


def run(spark, store, feed, data, checkpoint, files=None):
    bronze = f"{data}/bronze"
    sales_streams.append_stream(spark, feed, bronze, f"{checkpoint}/bronze", files)
    product_gold.product_gold_stream(spark, bronze, store, data, f"{checkpoint}/gold", files)
    return product_gold.gold_rows(product_gold.daily_totals_of(spark, data))


def test_a_correction_takes_back_what_it_replaces(spark, store, tmp_path):
    feed, march = str(tmp_path / "feed"), lambda d: dt.date(2026, 3, d)
    deliver = lambda *rows: spark.createDataFrame(rows, SALE_RECORDS).coalesce(1).write.mode("append").parquet(feed)
    totals = lambda: {tuple(r) for r in run(spark, store, feed, str(tmp_path / "data"), str(tmp_path / "ck")).collect()}

    deliver(sale(1, "rye", 2, 900, 1, 1), sale(2, "rye", 1, None, 1, 1), sale(3, "bun", 1, None, 2, 2), sale(3, "bun", 1, None, 2, 2))
    assert totals() == {("rye", march(1), 2, 3, 900), ("bun", march(2), 1, 1, None)}
    # Sale 1 was another product on another day, sale 2 had a price; an older version of sale 3 comes late.
    deliver(sale(1, "bun", 5, 700, 2, 9), sale(2, "rye", 1, 300, 1, 8), sale(3, "rye", 7, 1, 1, 1))
    assert totals() == {("rye", march(1), 1, 1, 300), ("bun", march(2), 2, 6, 700)}
    deliver(sale(2, "bun", 1, -300, 2, 10))
    assert totals() == {("bun", march(2), 3, 7, 400)}
    assert {tuple(r) for r in store.read("gold", product_gold.GOLD_TABLE).collect()} == totals()


@pytest.mark.parametrize("backwards", [False, True])
def test_tables_do_not_depend_on_order_batches_or_stops(spark, store, tmp_path, monkeypatch, backwards):
    monkeypatch.setattr(product_gold, "MERGE_EVERY", 2)
    parts = split_feed(spark, "sale_records", str(tmp_path / "parts"), 5, "ingested_at,sale_id")
    feed, data, checkpoint = str(tmp_path / "feed"), str(tmp_path / "data"), str(tmp_path / "ck")
    for upto in (1, 4, 5, 5):
        stage(parts[::-1] if backwards else parts, upto, feed)
        gold = run(spark, store, feed, data, checkpoint, files=1)
        forget_last_commit(f"{checkpoint}/gold")  # the next run repeats the last micro-batch
    folder = data_dir("sf0.001")
    assert_same_rows(gold, product_gold.SALES_STREAM_PRODUCT_GOLD_SQL, folder)
    assert_same_rows(product_gold.current_sales_of(spark, data), sales_feed.SALES_LATEST_SQL, folder)
    assert_same_rows(spark.read.parquet(f"{data}/bronze"), sales_streams.SALES_STREAM_BRONZE_SQL, folder)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_job_returns_gold_and_leaves_all_three_tables(spark, store, data_set):
    folder = data_dir(data_set)
    for _ in range(2):  # the second run finds nothing new
        gold = product_gold.sales_stream_product_gold(spark, folder, store)
        assert_same_rows(gold, product_gold.SALES_STREAM_PRODUCT_GOLD_SQL, folder)
    assert_same_rows(store.read("bronze", product_gold.BRONZE_TABLE), sales_streams.SALES_STREAM_BRONZE_SQL, folder)
    assert_same_rows(store.read("silver", product_gold.SILVER_TABLE), sales_feed.SALES_LATEST_SQL, folder)


@pytest.mark.parametrize("job", [sales_streams.sales_stream_bronze_append, sales_streams.sales_stream_dedup, product_gold.sales_stream_product_gold])
def test_a_replaced_feed_file_is_read_again(spark, store, tmp_path, job):
    feed = read_feed(spark, data_dir("sf0.001"), "sale_records")
    found = []
    for n, rows in enumerate((feed.where("sale_id % 2 = 0"), feed)):
        written = str(tmp_path / f"written-{n}")
        rows.coalesce(1).write.parquet(written)
        part = next(name for name in os.listdir(written) if name.endswith(".parquet"))
        shutil.copy(f"{written}/{part}", tmp_path / "sale_records.parquet")
        found.append(normalized(job(spark, str(tmp_path), store).collect()))
    assert found[0] != found[1]
    assert found[1] == normalized(job(spark, data_dir("sf0.001"), store).collect())
