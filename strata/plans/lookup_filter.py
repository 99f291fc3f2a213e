"""The lookup filter: sales kept when the city lookup agrees with their continent.

The city lookup is stored as a silver table and published under a session
view name, so Python (``spark.table``) and SQL (``spark.sql``) share it. The
key list for one continent is built in Python and published as a view; the
filtered sales are then defined in SQL over that view. A SQL statement cannot
see a Python variable, so naming a Python list inside SQL fails; the second
form binds the gathered keys into the statement as a query parameter.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lookup as ops
from strata.operators.tables import SILVER, TableStore
from strata.plans.common import geo_lookup, sales_feed, store_for
from strata.plans.sales_feed import silver_sales_frame

GEO_TABLE = "geo_lookup"
GEO_VIEW = "geo_lookup"
SILVER_SALES = "sales"
SALES_VIEW = "sales_feed"
DEFAULT_CONTINENT = "AF"

GEO_LOOKUP_PUBLISH_SQL = "SELECT city, country, continent FROM geo_lookup"
SILVER_SALES_PUBLISH_SQL = "SELECT sale_id, city, continent, amount FROM sale_records"
LOOKUP_CITY_KEYS_SQL = "SELECT city FROM geo_lookup WHERE continent = 'AF'"
LOOKUP_FILTERED_SALES_SQL = """
SELECT * FROM sale_records
WHERE continent = 'AF' AND city IN (SELECT city FROM geo_lookup WHERE continent = 'AF')
"""
LOOKUP_SALES_CITY_TOTALS_SQL = f"""
SELECT city, count(*) AS n_rows, sum(amount) AS total_amount
FROM ({LOOKUP_FILTERED_SALES_SQL}) s GROUP BY city
"""
LOOKUP_SALES_ALL_CONTINENTS_SQL = """
WITH pairs AS (SELECT DISTINCT city, continent FROM geo_lookup WHERE continent IS NOT NULL),
     q AS (SELECT s.continent, s.amount FROM sale_records s
           WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.city = s.city AND p.continent = s.continent))
SELECT c.continent, count(q.continent) AS n_rows, sum(q.amount) AS total_amount
FROM (SELECT DISTINCT continent FROM geo_lookup WHERE continent IS NOT NULL) c
LEFT JOIN q ON q.continent = c.continent
GROUP BY c.continent
"""
SALES_CONTINENT_MISMATCH_SQL = """
SELECT sale_id, city, continent, sold_at FROM sale_records s
WHERE continent IS NOT NULL AND city IN (SELECT city FROM geo_lookup)
  AND NOT EXISTS (SELECT 1 FROM geo_lookup g WHERE g.city = s.city AND g.continent = s.continent)
"""
SALES_UNKNOWN_CITY_SQL = """
SELECT city, count(*) AS n_rows FROM sale_records
WHERE city IS NULL OR city NOT IN (SELECT city FROM geo_lookup WHERE city IS NOT NULL)
GROUP BY city
"""
LOOKUP_DUPLICATE_CITIES_SQL = """
SELECT city, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       count(DISTINCT continent) AS n_continents
FROM geo_lookup GROUP BY city HAVING count(*) >= 2
"""

SALES_CITY_CLEANUP_CANDIDATES_SQL = """
WITH per_value AS (
  SELECT city, count(*) AS n_rows FROM sale_records
  WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM geo_lookup WHERE city IS NOT NULL)
  GROUP BY city),
     listed AS (SELECT DISTINCT city AS lookup_city, lower(trim(city)) AS folded FROM geo_lookup WHERE city IS NOT NULL)
SELECT p.city, l.lookup_city, p.n_rows FROM per_value p JOIN listed l ON lower(trim(p.city)) = l.folded
"""


def _view_suffix(value: str) -> str:
    return re.sub(r"[^0-9a-zA-Z]+", "_", value).strip("_").lower() or "blank"


def keys_view_name(continent: str) -> str:
    """Session view name of the key list for ``continent``, e.g. ``city_af``."""
    return f"city_{_view_suffix(continent)}"


def filtered_view_name(continent: str) -> str:
    """Session view name of the filtered sales for ``continent``, e.g. ``sales_af``."""
    return f"sales_{_view_suffix(continent)}"


def geo_lookup_publish(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the city lookup as a silver table and publish it as the ``geo_lookup`` view.

    Rows are stored as delivered. The view is defined over the table's name,
    so after the table is rewritten a new read through the view sees the new
    rows, from Python and SQL alike.
    """
    store = store_for(spark, store)
    store.write(geo_lookup(spark, source_dir), SILVER, GEO_TABLE)
    return store.publish_view(GEO_VIEW, SILVER, GEO_TABLE)


def silver_sales_publish(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite the silver sales table with the four columns the lookup filter reads."""
    store = store_for(spark, store)
    return store.write_and_read(silver_sales_frame(sales_feed(spark, source_dir)), SILVER, SILVER_SALES)


def lookup_city_keys(spark: SparkSession, source_dir: str, continent: str = DEFAULT_CONTINENT) -> DataFrame:
    """Cities the lookup places on ``continent``; a city listed twice appears twice."""
    return ops.lookup_keys(geo_lookup(spark, source_dir), continent)


def lookup_filtered_sales(spark: SparkSession, source_dir: str, continent: str = DEFAULT_CONTINENT) -> DataFrame:
    """Sales on ``continent`` whose city the lookup places there, through SQL views.

    The key list is built with the DataFrame API and published as a view;
    the filtered sales view is defined in SQL over it and read back by name.
    """
    sales_feed(spark, source_dir).createOrReplaceTempView(SALES_VIEW)
    keys_view = keys_view_name(continent)
    ops.lookup_keys(geo_lookup(spark, source_dir), continent).createOrReplaceTempView(keys_view)
    return ops.define_filtered_view(spark, filtered_view_name(continent), SALES_VIEW, keys_view, continent)


def lookup_filtered_sales_list(spark: SparkSession, source_dir: str, continent: str = DEFAULT_CONTINENT) -> DataFrame:
    """The same filter with the cities gathered on the driver and bound as literal values.

    The list is as long as the lookup has cities on the continent.
    """
    keys = ops.gather_keys(ops.lookup_keys(geo_lookup(spark, source_dir), continent), "city")
    sales_feed(spark, source_dir).createOrReplaceTempView(SALES_VIEW)
    return ops.filter_by_values(spark, SALES_VIEW, keys, continent)


def lookup_sales_city_totals(spark: SparkSession, source_dir: str, continent: str = DEFAULT_CONTINENT) -> DataFrame:
    """Rows and amount total per city of the lookup-filtered sales."""
    filtered = lookup_filtered_sales(spark, source_dir, continent)
    return filtered.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total_amount"))


def lookup_sales_all_continents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lookup filter for every continent of the lookup at once, counted per continent."""
    return ops.lookup_agreement_by_group(sales_feed(spark, source_dir), geo_lookup(spark, source_dir))


def sales_continent_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of a known city whose recorded continent is none the lookup lists for it."""
    mismatched = ops.group_contradictions(sales_feed(spark, source_dir), geo_lookup(spark, source_dir))
    return mismatched.select("sale_id", "city", "continent", "sold_at")


def sales_unknown_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """City values of the sales (NULL included) that the lookup does not list, with row counts."""
    return ops.unknown_keys(sales_feed(spark, source_dir), geo_lookup(spark, source_dir))


def lookup_duplicate_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities listed more than once in the lookup, with their countries and continents counted."""
    return ops.repeated_lookup_keys(geo_lookup(spark, source_dir))


def sales_city_cleanup_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales cities the lookup lists only up to case and outer spaces, with their row counts.

    Sizes the rows that the exact lookup filter drops because of how the
    city was typed, which the silver layer deliberately leaves uncleaned.
    """
    return ops.near_matches(sales_feed(spark, source_dir), geo_lookup(spark, source_dir))
