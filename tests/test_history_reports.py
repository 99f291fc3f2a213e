"""KPI snapshots, flows between countries, retention and standardized clients.

Compared with SQL on the data sets, and with results worked out by hand on rows made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.as_of import with_value_as_of
from strata.operators.sales import retention_cohorts
from strata.plans import customers, kpi_history, medallion, sales_feed
from support import assert_same_rows, data_dir, normalized

UTC = dt.timezone.utc


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (sales_feed.sales_country_flows, sales_feed.SALES_COUNTRY_FLOWS_SQL),
        (sales_feed.customer_retention_cohorts, sales_feed.CUSTOMER_RETENTION_SQL),
        (customers.clients_standardized, customers.CLIENTS_STANDARDIZED_SQL),
        (kpi_history.gold_kpi_snapshots, kpi_history.GOLD_KPI_SNAPSHOTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_sql(spark, job, sql, data_set):
    assert_same_rows(job(spark, data_dir(data_set)), sql, data_dir(data_set))


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_every_current_customer_is_clean_or_quarantined(spark, store, data_set):
    _, quarantined = customers.standardize_clients(spark, data_dir(data_set), store)
    assert_same_rows(quarantined, customers.CUSTOMERS_WITHOUT_COUNTRY_SQL, data_dir(data_set))


def test_value_as_of(spark):
    day = lambda text: dt.datetime.fromisoformat(f"2026-{text}+00:00")
    versions = spark.createDataFrame(
        [
            (1, day("01-10 08:00"), "Peru"), (1, day("01-10 08:00"), "Peru"), (1, day("01-10 12:00"), None),
            (1, day("02-01 00:00"), "Chad"), (2, day("03-01 00:00"), "Fiji"), (None, day("01-01 00:00"), "Mali"),
        ],
        "customer bigint, since timestamp, country string",
    )
    expected = [
        (1, day("01-01 00:00"), "Peru"),  # before the first version
        (1, day("01-10 07:59"), "Peru"), (1, day("01-10 08:00"), "Peru"), (1, day("01-10 12:00"), None), (1, day("01-20 00:00"), None),
        (1, day("02-01 00:00"), "Chad"), (1, day("06-01 00:00"), "Chad"), (1, day("06-01 00:00"), "Chad"),
        (2, day("02-01 00:00"), "Fiji"), (3, day("02-01 00:00"), None),
    ]
    events = spark.createDataFrame([row[:2] for row in expected], "customer bigint, sold timestamp")
    found = with_value_as_of(events, "sold", versions, "since", "customer", "country", "country_then")
    assert found.columns == ["customer", "sold", "country_then"]
    assert normalized(found.collect()) == normalized(expected)


def test_retention_by_hand(spark):
    bought = [(1, "2025-12-31 23:59:59"), (1, "2026-01-01 00:00:00"), (1, "2026-03-05 00:00:00"), (2, "2025-12-01 00:00:00"), (3, "2026-03-01 00:00:00")]
    sales = spark.createDataFrame(bought * 2, "customerID bigint, sold string").select("customerID", F.to_timestamp("sold").alias("sold_at"))
    december, march = dt.date(2025, 12, 1), dt.date(2026, 3, 1)
    assert {tuple(r) for r in retention_cohorts(sales).collect()} == {
        (december, 0, 2, 2, 1.0), (december, 1, 1, 2, 0.5), (december, 3, 1, 2, 0.5), (march, 0, 1, 1, 1.0)
    }


def test_snapshots_are_appended_once(spark, store):
    folder = data_dir("odd")
    month = lambda m: dt.datetime(2026, m, 1, tzinfo=UTC)
    append = lambda *times: normalized(kpi_history.append_kpi_snapshots(spark, folder, list(times), store).collect())
    assert append() == normalized([])
    first = append(month(3))
    assert first and append(month(3)) == first
    both = append(month(1), month(3))
    assert both > first and {row[0] for row in both - first} == {row[0] for row in normalized([(month(1),)])}
    assert normalized(kpi_history.gold_kpi_snapshots(spark, folder, store, [month(1), month(3)]).collect()) == both


def test_a_snapshot_after_everything_is_the_gold_kpi(spark, store):
    folder = data_dir("odd")
    late = kpi_history.append_kpi_snapshots(spark, folder, [dt.datetime(2040, 1, 1, tzinfo=UTC)], store)
    assert normalized(late.drop("refreshed_at").collect()) == normalized(medallion.gold_kpi_clients_per_franchise(spark, folder, store).collect())
