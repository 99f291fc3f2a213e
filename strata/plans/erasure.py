"""Erasing customers who have been inactive since a given date from every layer."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.key_filter import mark_possible
from strata.operators.tables import BRONZE, SILVER, TableStore
from strata.plans import medallion, sales_feed
from strata.plans.common import store_for
from strata.session import materialise

INACTIVE_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Layer, table and customer column; the name in the report.
CUSTOMER_TABLES = {
    "bronze_customers": (BRONZE, medallion.BRONZE_CUSTOMERS, "customerID"),
    "silver_clients": (SILVER, medallion.SILVER_CLIENTS, "id_client"),
}
SALES_TABLES = {
    "bronze_sales": (BRONZE, sales_feed.BRONZE_SALES, "customerID"),
    "silver_sales": (SILVER, sales_feed.CURRENT_SALES, "customerID"),
}

CUSTOMER_ERASURE_SQL = f"""
WITH active AS (
  SELECT customerID FROM customer_feed WHERE customerID IS NOT NULL AND updated_at >= '2026-01-01 00:00:00+00'
  UNION SELECT customerID FROM sale_records WHERE customerID IS NOT NULL AND sold_at >= '2026-01-01 00:00:00+00'),
     customers AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE customerID NOT IN (FROM active)) AS gone FROM customer_feed),
     sales AS (
  SELECT 'bronze_sales' AS name, customerID FROM sale_records
  UNION ALL SELECT 'silver_sales', customerID FROM ({sales_feed.SALES_LATEST_SQL}) s)
SELECT name AS table_name, n - gone AS n_rows, gone AS n_removed, 0 AS n_anonymized
FROM customers, (VALUES ('bronze_customers'), ('silver_clients')) t(name)
UNION ALL
SELECT name, count(*), 0, count(*) FILTER (WHERE customerID NOT IN (FROM active)) FROM sales GROUP BY name
"""


def active_customers(store: TableStore, since: dt.datetime) -> DataFrame:
    """Distinct ids with a customer version or a sale at or after ``since``, from the bronze tables."""
    ids = lambda table, time: store.read(BRONZE, table).where((F.col(time) >= F.lit(since)) & F.col("customerID").isNotNull()).select("customerID")
    return ids(medallion.BRONZE_CUSTOMERS, "updated_at").unionByName(ids(sales_feed.BRONZE_SALES, "sold_at")).distinct()


def inactive_customers(store: TableStore, since: dt.datetime) -> DataFrame:
    """Distinct ids that the tables name, but that have no activity at or after ``since``.

    Every table is asked: after a run that stopped partway, only some still name them.
    """
    tables = (CUSTOMER_TABLES | SALES_TABLES).values()
    ids = [store.read(layer, table).select(F.col(key).alias("customerID")) for layer, table, key in tables]
    named = reduce(DataFrame.unionByName, ids).where(F.col("customerID").isNotNull()).distinct()
    return named.join(active_customers(store, since), "customerID", "left_anti")


def _without(table: DataFrame, key: str, inactive: DataFrame, anonymize: bool) -> DataFrame:
    """``table`` without the ``inactive`` customers: their rows removed, or only their ids.

    Rows of most other customers, and rows without an id, skip the join and its shuffle.
    """
    marked = mark_possible(table, key, inactive.withColumnRenamed("customerID", key), "_possible")
    possible = F.col("_possible") & F.col(key).isNotNull()
    found = marked.where(possible)
    ids = inactive.select(F.col("customerID").alias("_inactive"))
    if anonymize:
        joined = found.join(ids, F.col(key) == F.col("_inactive"), "left")
        found = joined.withColumn(key, F.when(F.col("_inactive").isNull(), F.col(key)))
    else:
        found = found.join(ids, F.col(key) == F.col("_inactive"), "left_anti")
    return marked.where(~possible).select(*table.columns).unionByName(found.select(*table.columns))


def erase_inactive(store: TableStore, since: dt.datetime) -> DataFrame:
    """Erase customers without activity since ``since`` and report the rows of each table.

    Their rows leave the customer tables; their sales stay, without an id. Each
    table is replaced in one step. What shows that a customer is active is
    never erased, so a run after a stop finds the same customers and completes
    the erasure. The folders of earlier table versions still name them until
    those are removed.
    """
    inactive = materialise(inactive_customers(store, since), "inactive-customers")
    report = []
    for tables, anonymize in ((CUSTOMER_TABLES, False), (SALES_TABLES, True)):
        for name, (layer, table, key) in tables.items():
            counts = lambda layer=layer, table=table, key=key: store.read(layer, table).agg(F.count(F.lit(1)), F.count(key)).first()
            rows, named = counts()
            store.write(_without(store.read(layer, table), key, inactive, anonymize), layer, table)
            rows_left, named_left = counts()
            report.append((name, rows_left, rows - rows_left, named - named_left if anonymize else 0))
    return store.spark.createDataFrame(report, "table_name string, n_rows bigint, n_removed bigint, n_anonymized bigint")


def customer_erasure(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, since: dt.datetime = INACTIVE_SINCE
) -> DataFrame:
    """Load the customer and sales tables, erase inactive customers and compute the gold KPI again."""
    store = store_for(spark, store)
    medallion.silver_clients(spark, source_dir, store)
    franchises = medallion.silver_franchises(spark, source_dir, store)
    sales_feed.sales_bronze_ingest(spark, source_dir, store)
    sales_feed.sales_latest_version(spark, source_dir, store)
    report = erase_inactive(store, since)
    medallion.write_gold(store, medallion.gold_kpi_frame(store.read(SILVER, medallion.SILVER_CLIENTS), franchises))
    return report
