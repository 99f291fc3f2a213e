"""The bronze -> silver -> gold pipeline over the customer and franchise feeds.

* Bronze holds untouched copies of the raw feeds.
* Silver keeps the columns the business needs under its standard names
  (``customerID`` becomes ``id_client``); it selects and renames only, so
  repeated rows, NULLs and old versions all stay.
* Gold holds the clients-per-franchise KPI per client continent and country,
  over clients and franchises that share a country value.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the feeds
as ``<feed>.parquet``, and returns the table it produced, read back. Writes go
through ``TableStore`` (staged, atomic replacement).

The ``*_SQL`` constants state what some jobs return as plain SQL over views
named after the feeds; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import kpi
from strata.operators.conform import conform
from strata.operators.tables import BRONZE, GOLD, SILVER, TableStore
from strata.operators.versions import latest_non_null_key
from strata.plans.common import customer_feed, franchise_feed, store_for

CLIENT_COLUMNS = ["customerID", "first_name", "last_name", "country", "continent"]
CLIENT_RENAMES = {"customerID": "id_client"}
FRANCHISE_COLUMNS = ["franchiseID", "country", "size"]

BRONZE_CUSTOMERS = "sales_customers"
BRONZE_FRANCHISES = "sales_franchises"
SILVER_CLIENTS = "clients"
SILVER_FRANCHISES = "franchises"
GOLD_KPI = "kpi_clients_per_franchise"

# -- SQL statements of what the jobs return -----------------------------------

SILVER_CLIENTS_SQL = (
    "SELECT customerID AS id_client, first_name, last_name, country, continent FROM customer_feed"
)
SILVER_FRANCHISES_SQL = "SELECT franchiseID, country, size FROM franchise_feed"

# Every client row paired with every franchise row of the same country.
CLIENT_FRANCHISE_PAIRS_SQL = f"""
SELECT c.country, c.id_client, c.first_name, c.last_name, c.continent, f.franchiseID, f.size
FROM ({SILVER_CLIENTS_SQL}) c JOIN ({SILVER_FRANCHISES_SQL}) f ON c.country = f.country
"""

_RATIO_SQL = (
    "CASE WHEN nb_franchises = 0 THEN NULL "
    "ELSE ((200 * nb_clients + nb_franchises) // (2 * nb_franchises)) / 100 END"
)

# The KPI computed the long way: distinct counts over the full pair relation.
GOLD_KPI_SQL = f"""
SELECT continent, country, nb_clients, nb_franchises, {_RATIO_SQL} AS clients_par_franchise
FROM (SELECT continent, country, count(DISTINCT id_client) AS nb_clients,
             count(DISTINCT franchiseID) AS nb_franchises
      FROM ({CLIENT_FRANCHISE_PAIRS_SQL}) p GROUP BY continent, country) g
"""

GOLD_KPI_BY_SIZE_SQL = f"""
SELECT continent, country, size, nb_clients, nb_franchises, {_RATIO_SQL} AS clients_par_franchise
FROM (SELECT continent, country, size, count(DISTINCT id_client) AS nb_clients,
             count(DISTINCT franchiseID) AS nb_franchises
      FROM ({CLIENT_FRANCHISE_PAIRS_SQL}) p GROUP BY continent, country, size) g
"""

LATEST_CUSTOMERS_SQL = """
SELECT * FROM customer_feed WHERE customerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY updated_at DESC) = 1
"""

GOLD_KPI_LATEST_CUSTOMERS_SQL = f"""
SELECT continent, country, nb_clients, nb_franchises, {_RATIO_SQL} AS clients_par_franchise
FROM (SELECT c.continent, c.country, count(DISTINCT c.customerID) AS nb_clients,
             count(DISTINCT f.franchiseID) AS nb_franchises
      FROM ({LATEST_CUSTOMERS_SQL}) c JOIN ({SILVER_FRANCHISES_SQL}) f ON c.country = f.country
      GROUP BY c.continent, c.country) g
"""

GOLD_KPI_TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clients_par_franchise DESC, continent ASC NULLS FIRST,
                                        country ASC) AS INTEGER) AS rank,
       continent, country, nb_clients, nb_franchises, clients_par_franchise
FROM ({GOLD_KPI_SQL}) g WHERE clients_par_franchise IS NOT NULL
ORDER BY rank LIMIT 10
"""

# The mean adds each bar's values in ascending order, so it does not depend
# on the order in which rows arrive.
CHART_SERIES_SQL = f"""
SELECT country, nb_franchises, bar_height,
       CASE WHEN bar_height > 0 THEN printf('%.1f', bar_height) END AS bar_label
FROM (SELECT country, nb_franchises,
             list_sum(list_sort(list(clients_par_franchise))) / count(clients_par_franchise) AS bar_height
      FROM ({GOLD_KPI_SQL}) g WHERE clients_par_franchise IS NOT NULL
      GROUP BY country, nb_franchises) b
"""

CONTINENT_SUMMARY_SQL = f"""
SELECT continent, count(DISTINCT id_client) AS nb_clients, count(DISTINCT franchiseID) AS nb_franchises
FROM ({CLIENT_FRANCHISE_PAIRS_SQL}) p GROUP BY continent
"""

COUNTRIES_WITHOUT_FRANCHISE_SQL = f"""
SELECT country, count(DISTINCT id_client) AS nb_clients, count(*) AS n_rows
FROM ({SILVER_CLIENTS_SQL}) c
WHERE country IS NOT NULL
  AND country NOT IN (SELECT country FROM franchise_feed WHERE country IS NOT NULL)
GROUP BY country
"""

COUNTRIES_WITHOUT_CLIENTS_SQL = f"""
SELECT country, count(DISTINCT franchiseID) AS nb_franchises, count(*) AS n_rows
FROM ({SILVER_FRANCHISES_SQL}) f
WHERE country IS NOT NULL
  AND country NOT IN (SELECT country FROM customer_feed WHERE country IS NOT NULL)
GROUP BY country
"""

CLIENT_COUNTRY_COUNTS_SQL = f"""
SELECT continent, country, count(DISTINCT id_client) AS nb_clients, count(*) AS n_rows
FROM ({SILVER_CLIENTS_SQL}) c GROUP BY continent, country
"""

FRANCHISE_SIZE_COUNTS_SQL = f"""
SELECT country, size, count(DISTINCT franchiseID) AS nb_franchises, count(*) AS n_rows
FROM ({SILVER_FRANCHISES_SQL}) f GROUP BY country, size
"""

COUNTRY_CONTINENT_CONFLICTS_SQL = f"""
SELECT country, list_sort(list(DISTINCT continent)) AS continents, count(*) AS n_rows
FROM ({SILVER_CLIENTS_SQL}) c
WHERE country IS NOT NULL AND continent IS NOT NULL
GROUP BY country HAVING count(DISTINCT continent) >= 2
"""


# -- DataFrame steps ----------------------------------------------------------

def silver_clients_frame(customers: DataFrame) -> DataFrame:
    """Bronze customers conformed to the silver client columns."""
    return conform(customers, CLIENT_COLUMNS, CLIENT_RENAMES)


def silver_franchises_frame(franchises: DataFrame) -> DataFrame:
    """Bronze franchises conformed to the silver franchise columns."""
    return conform(franchises, FRANCHISE_COLUMNS)


def gold_kpi_frame(clients: DataFrame, franchises: DataFrame) -> DataFrame:
    """The gold KPI from silver clients and franchises."""
    return kpi.clients_per_franchise(clients, franchises).select(*kpi.GOLD_COLUMNS)


def write_gold(store: TableStore, gold: DataFrame) -> DataFrame:
    """Overwrite the gold table, its rows written in the order it is meant to be read.

    The table holds one row per continent and country, so the sort is cheap;
    files written in that order make a plain scan of a small table come back
    most clients per franchise first, though a table as such promises no
    order.
    """
    return store.write_and_read(gold.orderBy(*kpi.gold_read_order(gold)), GOLD, GOLD_KPI)


def _silver_frames(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        silver_clients_frame(customer_feed(spark, source_dir)),
        silver_franchises_frame(franchise_feed(spark, source_dir)),
    )


# -- jobs: bronze ---------------------------------------------------------------

def bronze_copy_franchises(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create or replace the bronze franchise table as a full copy of the feed.

    Stated as ``CREATE OR REPLACE TABLE bronze.sales_franchises AS SELECT *
    FROM <feed>``; the staged write keeps the previous table readable if the
    copy fails.
    """
    store = store_for(spark, store)
    franchise_feed(spark, source_dir).createOrReplaceTempView("franchise_feed_raw")
    return store.replace_table_as("SELECT * FROM franchise_feed_raw", BRONZE, BRONZE_FRANCHISES)


def bronze_ingest_customers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite the bronze customer table with the feed, read against its declared schema."""
    store = store_for(spark, store)
    return store.write_and_read(customer_feed(spark, source_dir), BRONZE, BRONZE_CUSTOMERS)


# -- jobs: silver ---------------------------------------------------------------

def silver_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Copy customers to bronze, then conform them into the silver client table."""
    store = store_for(spark, store)
    bronze = bronze_ingest_customers(spark, source_dir, store)
    return store.write_and_read(silver_clients_frame(bronze), SILVER, SILVER_CLIENTS)


def silver_franchises(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Copy franchises to bronze, then conform them into the silver franchise table."""
    store = store_for(spark, store)
    bronze = bronze_copy_franchises(spark, source_dir, store)
    return store.write_and_read(silver_franchises_frame(bronze), SILVER, SILVER_FRANCHISES)


# -- jobs: gold and reports -----------------------------------------------------

def client_franchise_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver client row paired with every silver franchise row of its country.

    The relation the KPI is defined over; its size is clients x franchises
    per country, so the KPI itself never builds it.
    """
    clients, franchises = _silver_frames(spark, source_dir)
    pairs = kpi.pair_by_key(clients, franchises, "country")
    return pairs.select("country", "id_client", "first_name", "last_name", "continent", "franchiseID", "size")


def gold_kpi_clients_per_franchise(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compute the gold KPI from the conformed feeds and overwrite the gold table."""
    store = store_for(spark, store)
    clients, franchises = _silver_frames(spark, source_dir)
    return write_gold(store, gold_kpi_frame(clients, franchises))


def medallion_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Full refresh of all layers, in order, each step reading the table the previous wrote.

    Every table is recomputed from the feeds and replaced atomically, so a
    rerun, or a rerun after a stop partway, leaves the five tables as one
    clean run does and no reader sees a half-written table.
    """
    store = store_for(spark, store)
    store.ensure_layers(BRONZE, SILVER, GOLD)
    bronze_franchises = bronze_copy_franchises(spark, source_dir, store)
    bronze_customers = bronze_ingest_customers(spark, source_dir, store)
    clients = store.write_and_read(silver_clients_frame(bronze_customers), SILVER, SILVER_CLIENTS)
    franchises = store.write_and_read(silver_franchises_frame(bronze_franchises), SILVER, SILVER_FRANCHISES)
    return write_gold(store, gold_kpi_frame(clients, franchises))


def gold_kpi_top_countries(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The ten gold rows with the most clients per franchise, ranked, as the gold table is read."""
    gold = gold_kpi_clients_per_franchise(spark, source_dir, store)
    rated = gold.where(F.col("clients_par_franchise").isNotNull())
    return kpi.top_rows(rated, kpi.gold_read_order(rated), 10)


def chart_series(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bar heights and labels of the clients-per-franchise chart, read from the gold table."""
    return kpi.chart_series(gold_kpi_clients_per_franchise(spark, source_dir, store))


def gold_kpi_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold KPI split by franchise size as recorded."""
    clients, franchises = _silver_frames(spark, source_dir)
    return kpi.clients_per_franchise(clients, franchises, franchise_group=("size",))


def gold_kpi_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold KPI with HyperLogLog distinct counts, for inputs too large to count exactly."""
    clients, franchises = _silver_frames(spark, source_dir)
    return kpi.clients_per_franchise(clients, franchises, approx=True).select(*kpi.GOLD_COLUMNS)


def gold_kpi_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold KPI over the latest version of each customer, so a moved customer counts once."""
    versions = customer_feed(spark, source_dir).select("customerID", "updated_at", "continent", "country")
    clients = latest_non_null_key(versions, "customerID", ["updated_at"]).withColumnRenamed("customerID", "id_client")
    franchises = silver_franchises_frame(franchise_feed(spark, source_dir))
    return gold_kpi_frame(clients, franchises)


def continent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clients and franchises per client continent, over countries present on both sides."""
    clients, franchises = _silver_frames(spark, source_dir)
    return kpi.continent_summary(clients, franchises)


def countries_without_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client countries that no franchise row carries, so they drop out of the KPI."""
    clients, franchises = _silver_frames(spark, source_dir)
    return kpi.keys_missing_on_other_side(clients, franchises, "country", "id_client", "nb_clients")


def countries_without_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise countries that no client row carries, so they drop out of the KPI."""
    clients, franchises = _silver_frames(spark, source_dir)
    return kpi.keys_missing_on_other_side(franchises, clients, "country", "franchiseID", "nb_franchises")


def client_country_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clients and rows per continent and country of the silver clients."""
    clients, _ = _silver_frames(spark, source_dir)
    return kpi.group_counts(clients, ["continent", "country"], "id_client", "nb_clients")


def franchise_size_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct franchises and rows per country and size of the silver franchises."""
    _, franchises = _silver_frames(spark, source_dir)
    return kpi.group_counts(franchises, ["country", "size"], "franchiseID", "nb_franchises")


def country_continent_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose client rows name several continents (they appear twice in gold)."""
    clients, _ = _silver_frames(spark, source_dir)
    return kpi.value_conflicts(clients, "country", "continent", "continents")
