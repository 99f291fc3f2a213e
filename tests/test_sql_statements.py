"""Every job that has a SQL statement of its result gives the same rows as that statement on DuckDB.

The statements are written the direct way (for the KPI: distinct counts over
the full client-franchise pair relation), so they check the jobs' shortcuts.
They run on the regular data set and on the one with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from strata.errors import MergeCardinalityError
from strata.plans import client_merges, customers, lookup_filter, medallion, quality_report, sales_feed
from strata.streaming import client_stream, sales_streams
from support import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (sales_feed.sales_bronze_ingest, "SELECT * FROM sale_records"),
    (sales_feed.sales_validate, sales_feed.SALES_VALID_SQL),
    (sales_feed.sales_quarantine, sales_feed.SALES_QUARANTINE_SQL),
    (sales_feed.sales_exact_dedup, sales_feed.SALES_EXACT_DEDUP_SQL),
    (sales_feed.sales_latest_version, sales_feed.SALES_LATEST_SQL),
    (sales_streams.sales_stream_bronze_append, sales_streams.SALES_STREAM_BRONZE_SQL),
    (sales_streams.sales_stream_dedup, sales_streams.SALES_STREAM_DEDUP_SQL),
    (sales_streams.sales_stream_hourly_city, sales_streams.SALES_STREAM_HOURLY_CITY_SQL),
    (customers.customer_latest_version, customers.CUSTOMER_LATEST_SQL),
    (customers.customer_feed_profile, customers.CUSTOMER_FEED_PROFILE_SQL),
    (customers.customer_country_moves, customers.CUSTOMER_COUNTRY_MOVES_SQL),
    (client_merges.client_updates_validate, client_merges.CLIENT_UPDATES_VALIDATE_SQL),
    (quality_report.quarantine_summary, quality_report.QUARANTINE_SUMMARY_SQL),
    (medallion.gold_kpi_top_countries, medallion.GOLD_KPI_TOP_COUNTRIES_SQL),
    (medallion.gold_kpi_by_size, medallion.GOLD_KPI_BY_SIZE_SQL),
    (medallion.countries_without_franchise, medallion.COUNTRIES_WITHOUT_FRANCHISE_SQL),
    (medallion.countries_without_clients, medallion.COUNTRIES_WITHOUT_CLIENTS_SQL),
    (medallion.client_country_counts, medallion.CLIENT_COUNTRY_COUNTS_SQL),
    (medallion.franchise_size_counts, medallion.FRANCHISE_SIZE_COUNTS_SQL),
    (medallion.country_continent_conflicts, medallion.COUNTRY_CONTINENT_CONFLICTS_SQL),
    (medallion.gold_kpi_latest_customers, medallion.GOLD_KPI_LATEST_CUSTOMERS_SQL),
    (lookup_filter.geo_lookup_publish, lookup_filter.GEO_LOOKUP_PUBLISH_SQL),
    (lookup_filter.silver_sales_publish, lookup_filter.SILVER_SALES_PUBLISH_SQL),
    (lookup_filter.lookup_city_keys, lookup_filter.LOOKUP_CITY_KEYS_SQL),
    (lookup_filter.lookup_filtered_sales, lookup_filter.LOOKUP_FILTERED_SALES_SQL),
    (lookup_filter.lookup_filtered_sales_list, lookup_filter.LOOKUP_FILTERED_SALES_SQL),
    (lookup_filter.lookup_sales_city_totals, lookup_filter.LOOKUP_SALES_CITY_TOTALS_SQL),
    (lookup_filter.lookup_sales_all_continents, lookup_filter.LOOKUP_SALES_ALL_CONTINENTS_SQL),
    (lookup_filter.sales_continent_mismatch, lookup_filter.SALES_CONTINENT_MISMATCH_SQL),
    (lookup_filter.sales_unknown_city, lookup_filter.SALES_UNKNOWN_CITY_SQL),
    (lookup_filter.lookup_duplicate_cities, lookup_filter.LOOKUP_DUPLICATE_CITIES_SQL),
    (medallion.bronze_copy_franchises, "SELECT * FROM franchise_feed"),
    (medallion.bronze_ingest_customers, "SELECT * FROM customer_feed"),
    (medallion.silver_clients, medallion.SILVER_CLIENTS_SQL),
    (medallion.silver_franchises, medallion.SILVER_FRANCHISES_SQL),
    (medallion.client_franchise_join, medallion.CLIENT_FRANCHISE_PAIRS_SQL),
    (medallion.gold_kpi_clients_per_franchise, medallion.GOLD_KPI_SQL),
    (medallion.medallion_refresh, medallion.GOLD_KPI_SQL),
    (medallion.chart_series, medallion.CHART_SERIES_SQL),
    (medallion.continent_summary, medallion.CONTINENT_SUMMARY_SQL),
    (client_merges.merge_insert_only, client_merges.MERGE_INSERT_ONLY_SQL),
    (client_merges.merge_upsert, client_merges.MERGE_UPSERT_SQL),
    (client_merges.merge_insert_only_metrics, client_merges.MERGE_INSERT_ONLY_METRICS_SQL),
    (client_merges.merge_upsert_metrics, client_merges.MERGE_UPSERT_METRICS_SQL),
    (client_merges.merge_table_reset, client_merges.MERGE_TABLE_RESET_SQL),
    (client_merges.merge_cardinality_check, client_merges.MERGE_CARDINALITY_CHECK_SQL),
    (client_merges.merge_row_outcomes, client_merges.MERGE_ROW_OUTCOMES_SQL),
    (client_merges.merge_batches_in_order, client_merges.MERGE_LATEST_CHANGE_SQL),
    (client_merges.merge_latest_change_upsert, client_merges.MERGE_LATEST_CHANGE_SQL),
    (client_merges.merge_batch_metrics, client_merges.MERGE_BATCH_METRICS_SQL),
    (client_merges.client_change_history, client_merges.CLIENT_CHANGE_HISTORY_SQL),
    (lookup_filter.sales_city_cleanup_candidates, lookup_filter.SALES_CITY_CLEANUP_CANDIDATES_SQL),
    (client_stream.client_updates_stream_upsert, client_merges.MERGE_LATEST_CHANGE_SQL),
    (sales_feed.sales_by_franchise, sales_feed.SALES_BY_FRANCHISE_SQL),
    (sales_feed.sales_enriched_franchise, sales_feed.SALES_ENRICHED_SQL),
    (sales_feed.sales_by_country_size, sales_feed.SALES_BY_COUNTRY_SIZE_SQL),
    (sales_feed.sales_daily_city, sales_feed.SALES_DAILY_CITY_SQL),
    (sales_feed.clients_per_franchise_from_sales, sales_feed.CLIENTS_PER_FRANCHISE_FROM_SALES_SQL),
    (sales_feed.sales_top_franchises_per_country, sales_feed.SALES_TOP_FRANCHISES_SQL),
    (sales_feed.sales_customer_totals, sales_feed.SALES_CUSTOMER_TOTALS_SQL),
    (sales_feed.sales_late_arrival_report, sales_feed.SALES_LATE_ARRIVAL_SQL),
    (sales_feed.sales_refunds_by_franchise, sales_feed.SALES_REFUNDS_BY_FRANCHISE_SQL),
]


# Jobs that upsert change batch 1 and must refuse when it matches a client twice.
UPSERTS_OF_BATCH_1 = {
    client_merges.merge_upsert,
    client_merges.merge_upsert_metrics,
    client_merges.merge_row_outcomes,
}


def batch_1_has_repeated_matches(folder: str) -> bool:
    sql = f"SELECT * FROM ({client_merges.MERGE_CARDINALITY_CHECK_SQL}) c WHERE batch_id = 1"
    return bool(duckdb_rows(sql, folder)[1])


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, data_set):
    folder = data_dir(data_set)
    if job in UPSERTS_OF_BATCH_1 and batch_1_has_repeated_matches(folder):
        with pytest.raises(MergeCardinalityError):
            job(spark, folder)
        return
    assert_same_rows(job(spark, folder), sql, folder)


def test_refused_upsert_leaves_table_as_seeded(spark):
    folder = data_dir("odd")
    assert batch_1_has_repeated_matches(folder)
    with pytest.raises(MergeCardinalityError):
        client_merges.merge_upsert(spark, folder)
    table = spark.table(f"{client_merges.SILVER}.{client_merges.TARGET}")
    assert_same_rows(table, client_merges.MERGE_TABLE_RESET_SQL, folder)
