"""Reports against results worked out by hand, on small feeds with NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import client_merges, medallion, sales_feed
from strata.sources.schemas import FEEDS, struct_of

# All rows are made up for the tests.
ROWS = {
    "sale_records": (
        "sale_id customerID franchiseID amount sold_at ingested_at",
        [
            (1, 7, 10, 500, "2025-03-01 10:00:00", "2025-03-01 10:05:00"),
            (1, 7, 10, 300, "2025-03-01 10:00:00", "2025-03-02 10:00:00"),  # corrected a day later
            (2, 7, 11, 300, "2025-03-01 23:59:59", "2025-03-02 00:59:59"),  # an hour is not late
            (2, 7, 11, 300, "2025-03-01 23:59:59", "2025-03-02 00:59:59"),
            (3, None, 12, None, "2025-03-02 08:00:00", "2025-03-02 08:00:00"),
            (4, 8, 13, 100, "2025-03-02 09:00:00", "2025-03-02 09:00:01"),
            (5, 8, 99, 900, "2025-03-02 10:00:00", "2025-03-02 10:00:00"),  # franchise not in the feed
        ],
    ),
    "franchise_feed": (
        "franchiseID country",
        [(10, "France"), (11, "France"), (12, "France"), (13, "France"), (13, "France"), (14, None), (15, "Peru")],
    ),
    "customer_feed": ("customerID country", [(1, "France"), (2, "Japan"), (2, "Japan"), (3, None)]),
    "client_master": ("client_id name", [(5, "Ada")]),
    "client_updates": (
        "client_id name batch_id",
        [(None, "A", 1), (5, "B", 1), (5, "B", 1), (5, "C", 2), (6, "D", 2), (6, "E", 2), (7, "F", 1)],
    ),
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    for name, (columns, rows) in ROWS.items():
        given = columns.split()
        texts = [tuple(None if v is None else str(v) for v in row) for row in rows]
        df = spark.createDataFrame(texts, ", ".join(f"{c} string" for c in given))
        fields = struct_of(FEEDS[name]).fields
        df = df.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_top_franchises_rank_ties_by_id(spark, feeds):
    top = sales_feed.sales_top_franchises_per_country(spark, feeds)
    assert found(top, "rank", "franchiseID", "total_amount", "franchise_country") == [
        (1, 10, 300, "France"), (2, 11, 300, "France"), (3, 13, 100, "France"),
    ]


def test_customer_totals_use_corrected_sales(spark, feeds):
    totals = sales_feed.sales_customer_totals(spark, feeds)
    assert found(totals, "customerID", "n_sales", "total_amount", "n_franchises") == [(7, 2, 600, 2), (8, 2, 1000, 2)]


def test_late_arrivals_count_every_delivery(spark, feeds):
    late = sales_feed.sales_late_arrival_report(spark, feeds)
    assert found(late, "sale_date", "n_rows", "n_late", "max_delay_seconds") == [
        (dt.date(2025, 3, 1), 4, 1, 86400), (dt.date(2025, 3, 2), 3, 0, 1),
    ]


def test_repeated_and_missing_client_keys(spark, feeds, store):
    bad = client_merges.client_updates_validate(spark, feeds, store)
    assert found(bad, "batch_id", "client_id", "name", "reason") == [
        (1, 5, "B", "repeated_key"), (1, 5, "B", "repeated_key"), (1, None, "A", "null_key"),
        (2, 6, "D", "repeated_key"), (2, 6, "E", "repeated_key"),
    ]
    assert found(client_merges.merge_cardinality_check(spark, feeds), "batch_id", "client_id", "n_rows") == [(1, 5, 2)]


def test_countries_on_one_side_only(spark, feeds):
    assert found(medallion.countries_without_franchise(spark, feeds), "country", "nb_clients", "n_rows") == [("Japan", 1, 2)]
    assert found(medallion.countries_without_clients(spark, feeds), "country", "nb_franchises", "n_rows") == [("Peru", 1, 1)]
