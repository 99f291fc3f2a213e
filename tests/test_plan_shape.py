"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from strata.operators import merge
from strata.plans import client_merges, customers, lookup_filter, medallion, quality_report, sales_feed
from strata.plans.common import client_master
from support import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_JOBS = [
    sales_feed.sales_exact_dedup, sales_feed.sales_by_franchise, sales_feed.sales_enriched_franchise,
    sales_feed.sales_by_country_size, sales_feed.sales_daily_city, sales_feed.sales_amount_quantiles,
    sales_feed.sales_distinct_customers_approx, sales_feed.clients_per_franchise_from_sales,
    sales_feed.sales_top_franchises_per_country, sales_feed.sales_customer_totals,
    sales_feed.sales_late_arrival_report, sales_feed.sales_refunds_by_franchise, customers.customer_latest_version, customers.customer_feed_profile,
    customers.customer_country_moves,
    medallion.gold_kpi_by_size, medallion.gold_kpi_approx, medallion.gold_kpi_latest_customers,
    medallion.continent_summary, medallion.countries_without_franchise, medallion.countries_without_clients,
    medallion.client_country_counts, medallion.franchise_size_counts, medallion.country_continent_conflicts,
    medallion.client_franchise_join, lookup_filter.lookup_filtered_sales, lookup_filter.lookup_filtered_sales_list,
    lookup_filter.lookup_sales_all_continents, lookup_filter.sales_continent_mismatch,
    lookup_filter.sales_unknown_city, lookup_filter.lookup_duplicate_cities, client_merges.merge_cardinality_check,
    client_merges.merge_row_outcomes, client_merges.merge_batch_metrics, client_merges.client_change_history,
    lookup_filter.sales_city_cleanup_candidates, quality_report.quarantine_summary,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_lookup_filter_is_a_semi_join_with_pushed_filter(spark):
    plan = plan_of(lookup_filter.lookup_filtered_sales(spark, data_dir("sf0.01")))
    assert "LeftSemi" in plan
    assert "PushedFilters: [IsNotNull(continent), EqualTo(continent,AF)]" in plan


def test_literal_keys_reach_the_scan(spark):
    plan = plan_of(lookup_filter.lookup_filtered_sales_list(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(continent), In(city, [" in plan


def test_upsert_scans_the_target_without_shuffling_it(spark):
    folder = data_dir("sf0.01")
    plan = plan_of(merge.upsert_plan(client_master(spark, folder), client_merges.batch_changes(spark, folder, 1), ["client_id"]))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(medallion.gold_kpi_frame(*medallion._silver_frames(spark, data_dir("sf0.01"))))
    assert "ReadSchema: struct<customerID:bigint,country:string,continent:string>" in plan
    assert "ReadSchema: struct<franchiseID:bigint,country:string>" in plan


SALES_REPORT_COLUMNS = {
    sales_feed.sales_by_franchise: {"franchiseID", "amount", "sold_at"},
    sales_feed.sales_daily_city: {"city", "amount", "sold_at"},
    sales_feed.sales_amount_quantiles: {"continent", "amount"},
    sales_feed.sales_by_country_size: {"franchiseID", "amount"},
    sales_feed.sales_top_franchises_per_country: {"franchiseID", "amount"},
    sales_feed.sales_customer_totals: {"customerID", "franchiseID", "amount", "sold_at"},
    sales_feed.sales_refunds_by_franchise: {"franchiseID", "amount", "sold_at"},
}


@pytest.mark.parametrize("job", SALES_REPORT_COLUMNS, ids=[j.__name__ for j in SALES_REPORT_COLUMNS])
def test_sales_reports_read_only_their_columns(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(job(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = next(schema for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "sale_id" in schema)
    assert {column.split(":")[0] for column in read.split(",")} == {"sale_id", "ingested_at"} | SALES_REPORT_COLUMNS[job]
