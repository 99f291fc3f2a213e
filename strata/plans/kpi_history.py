"""History of the gold KPI: one snapshot per refresh, to follow clients per franchise over time.

A snapshot for time R holds the KPI over the customer versions written, and
the franchises opened, before R. The history is appended to once per refresh:
a refresh that it already holds changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import ratio_half_up
from strata.operators.batches import committed_steps, step_folder
from strata.operators.kpi import GOLD_COLUMNS
from strata.operators.tables import GOLD, TableStore
from strata.plans.common import customer_feed, franchise_feed, store_for
from strata.session import source_id

KPI_HISTORY = "kpi_clients_per_franchise_history"
HISTORY_COLUMNS = ["refreshed_at", *GOLD_COLUMNS]
_HISTORY = "refreshed_at timestamp, continent string, country string, nb_clients bigint, nb_franchises bigint, clients_par_franchise double"

# Midnight UTC on the first of each month from February 2025 to July 2026.
MONTHLY = [dt.datetime(2025 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(1, 19)]

GOLD_KPI_SNAPSHOTS_SQL = """
WITH refreshes AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00', INTERVAL 1 MONTH)) AS refreshed_at),
     clients AS (
  SELECT refreshed_at, continent, country, count(DISTINCT customerID) AS nb_clients
  FROM refreshes JOIN customer_feed ON updated_at < refreshed_at WHERE country IS NOT NULL GROUP BY ALL),
     franchises AS (
  SELECT refreshed_at, country, count(DISTINCT franchiseID) AS nb_franchises
  FROM refreshes JOIN franchise_feed ON opened_at < refreshed_at WHERE country IS NOT NULL GROUP BY ALL)
SELECT c.refreshed_at, c.continent, c.country, nb_clients, nb_franchises,
       CASE WHEN nb_franchises > 0 THEN ((200 * nb_clients + nb_franchises) // (2 * nb_franchises)) / 100 END AS clients_par_franchise
FROM clients c JOIN franchises f ON c.refreshed_at = f.refreshed_at AND c.country = f.country
"""


def _micros(at: dt.datetime) -> int:
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _counts_over_time(rows: DataFrame, group: list[str], id_col: str, seen_at: str, refreshes: list[int], name: str) -> DataFrame:
    """Distinct ids per group at each refresh, from the first time that each id was seen in the group."""
    first = rows.where("country IS NOT NULL").groupBy(*group, id_col).agg(F.min(F.unix_micros(seen_at)).alias("_seen"))
    # The place of the first refresh after that time; at the end of the list there is none.
    place = F.size(F.filter(F.lit(refreshes), lambda r: r <= F.col("_seen")))
    counted = first.groupBy(*group, place.alias("_from")).agg(F.count(id_col).alias("_new")).where(F.col("_from") < len(refreshes))
    # From here on there is at most one row per group and refresh.
    later = counted.select(*group, "_new", F.explode(F.sequence("_from", F.lit(len(refreshes) - 1))).alias("_place"))
    return later.groupBy(*group, "_place").agg(F.sum("_new").alias(name))


def kpi_snapshots(customers: DataFrame, franchises: DataFrame, refreshes: list[dt.datetime]) -> DataFrame:
    """The gold KPI as of each refresh time, all from one pass over each feed."""
    times = sorted({_micros(r) for r in refreshes})
    clients = _counts_over_time(customers, ["continent", "country"], "customerID", "updated_at", times, "nb_clients")
    stores = _counts_over_time(franchises, ["country"], "franchiseID", "opened_at", times, "nb_franchises")
    joined = clients.join(stores, ["country", "_place"])
    return joined.select(
        F.timestamp_micros(F.element_at(F.lit(times), F.col("_place") + 1)).alias("refreshed_at"),
        "continent",
        "country",
        "nb_clients",
        "nb_franchises",
        ratio_half_up("nb_clients", "nb_franchises").alias("clients_par_franchise"),
    )


def append_kpi_snapshots(
    spark: SparkSession, source_dir: str, refreshes: list[dt.datetime], store: TableStore | None = None
) -> DataFrame:
    """Append a snapshot for each refresh time that the history lacks, and read the history back.

    The history belongs to the table and the source folder. It has one row per
    refresh, continent and country, so each append writes it as a whole, as a
    new version: readers see all of an append or nothing.
    """
    store = store_for(spark, store)
    ledger = f"{store.table_root(GOLD, KPI_HISTORY)}/history-{source_id(source_dir)}"
    steps = committed_steps(spark, ledger)
    history = spark.read.schema(_HISTORY).parquet(steps[-1].location) if steps else spark.createDataFrame([], _HISTORY)
    held = {row[0] for row in history.select(F.unix_micros("refreshed_at")).distinct().collect()}
    missing = [r for r in refreshes if _micros(r) not in held]
    if missing or not steps:
        new = kpi_snapshots(customer_feed(spark, source_dir), franchise_feed(spark, source_dir), missing) if missing else history.limit(0)
        step = steps[-1].step + 1 if steps else 0
        store.write(history.unionByName(new), GOLD, KPI_HISTORY, path=step_folder(ledger, step, "batch", step))
    else:
        store.point(GOLD, KPI_HISTORY, steps[-1].location)
    return store.read(GOLD, KPI_HISTORY)


def gold_kpi_snapshots(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, refreshes: list[dt.datetime] = MONTHLY
) -> DataFrame:
    """The history of the gold KPI with one snapshot per refresh time, by default one a month."""
    return append_kpi_snapshots(spark, source_dir, refreshes, store)
