"""Structured Streaming jobs over the sales feed.

All three read the feed as a file stream (new files in the feed's folder
become new micro-batches) and keep their progress in a checkpoint folder, so
stopping and restarting a job with the same checkpoint resumes where it left
off. The ``(spark, source_dir)`` entry points run the stream until the files
present are consumed (``availableNow``) and return the result table.

* Bronze append: the Parquet file sink, whose commit log makes every
  micro-batch land exactly once.
* Deduplication: each micro-batch is reduced to the first delivery per
  ``sale_id`` and stored in a folder of its own, which a replay overwrites. The
  table is the first delivery over all folders, so files may come in any
  order, and no micro-batch reads what is stored.
* Hourly city totals: an event-time window aggregation without a watermark,
  so a row counts in the hour it was sold however late it arrives; each
  micro-batch rewrites the (small) result table atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import committed_steps, step_folder
from strata.operators.tables import BRONZE, SILVER, TableStore
from strata.operators.versions import first_per_key
from strata.plans.common import store_for
from strata.sources import feed_path, read_stream_declared
from strata.sources.schemas import SALE_RECORDS
from strata.streaming.folders import run_available, stream_folders

STREAM_BRONZE = "sale_records_stream"
STREAM_DEDUP = "sales_first_delivery"
STREAM_HOURLY = "sales_hourly_city"

SALES_STREAM_BRONZE_SQL = "SELECT * FROM sale_records"
SALES_STREAM_DEDUP_SQL = """
SELECT * FROM sale_records
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at ASC) = 1
"""
SALES_STREAM_HOURLY_CITY_SQL = """
SELECT city, timezone('UTC', date_trunc('hour', timezone('UTC', sold_at))) AS hour_start, count(*) AS n_rows,
       sum(amount) AS total_amount
FROM sale_records GROUP BY ALL
"""


def append_stream(
    spark: SparkSession, source: str, data_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append the sales feed at ``source`` to the Parquet folder ``data_path``, exactly once.

    Runs until the files present are consumed. Restarting with the same
    ``checkpoint`` picks up only files not yet appended. ``data_path`` and
    ``checkpoint`` belong together: the sink's own log in ``data_path`` skips
    micro-batch ids it has committed, so a new checkpoint needs a new folder.
    """
    stream = read_stream_declared(spark, source, SALE_RECORDS, max_files_per_trigger)
    run_available(stream.writeStream.format("parquet"), checkpoint, data_path)


def dedup_stream(
    spark: SparkSession,
    source: str,
    data_path: str,
    checkpoint: str,
    key: str = "sale_id",
    order: str = "ingested_at",
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the first delivery of each ``key`` of the feed in the Parquet folder ``data_path``.

    Each micro-batch stores its own first deliveries; ``first_deliveries`` reads the result.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        first_per_key(batch, [key], [order]).write.mode("overwrite").parquet(f"{data_path}/epoch={epoch_id}")

    stream = read_stream_declared(spark, source, SALE_RECORDS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), checkpoint)


def first_deliveries(spark: SparkSession, data_path: str, key: str = "sale_id", order: str = "ingested_at") -> DataFrame:
    """The first delivery of each ``key`` that ``dedup_stream`` has seen."""
    stored = spark.read.schema(SALE_RECORDS).option("recursiveFileLookup", "true").parquet(data_path)
    return first_per_key(stored, [key], [order])


def hourly_city_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    layer: str,
    table: str,
    checkpoint: str,
    ledger: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain rows and amount per (city, UTC hour of sale) as the table ``layer.table``.

    No watermark: late rows are added to their hour whenever they arrive.
    The state holds one entry per city and hour. Versions are kept in
    ``ledger``, where a later run finds the last one.
    """
    stream = read_stream_declared(spark, source, SALE_RECORDS, max_files_per_trigger)
    totals = stream.groupBy("city", F.window("sold_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("total_amount")
    )
    shaped = totals.select("city", F.col("w.start").alias("hour_start"), "n_rows", "total_amount")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.write(batch, layer, table, path=step_folder(ledger, epoch_id, "epoch", epoch_id))

    run_available(shaped.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


# -- (spark, source_dir) entry points -----------------------------------------------
# A later run on the same folder goes on where the last one stopped; restart=True starts over.

def sales_stream_bronze_append(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, restart: bool = False
) -> DataFrame:
    """Stream the sales feed into a bronze table and read it back."""
    store = store_for(spark, store)
    checkpoint, data = stream_folders(spark, store, BRONZE, STREAM_BRONZE, source_dir, "sale_records", restart)
    append_stream(spark, feed_path(source_dir, "sale_records"), data, checkpoint)
    store.point(BRONZE, STREAM_BRONZE, data)
    return store.read(BRONZE, STREAM_BRONZE)


def sales_stream_dedup(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, restart: bool = False
) -> DataFrame:
    """Stream the sales feed into a table holding the first delivery of each sale."""
    store = store_for(spark, store)
    checkpoint, data = stream_folders(spark, store, SILVER, STREAM_DEDUP, source_dir, "sale_records", restart)
    dedup_stream(spark, feed_path(source_dir, "sale_records"), data, checkpoint)
    return store.write_and_read(first_deliveries(spark, data), SILVER, STREAM_DEDUP)


def sales_stream_hourly_city(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, restart: bool = False
) -> DataFrame:
    """Stream the sales feed into hourly totals per recorded city and read them back."""
    store = store_for(spark, store)
    checkpoint, ledger = stream_folders(spark, store, SILVER, STREAM_HOURLY, source_dir, "sale_records", restart)
    hourly_city_stream(spark, feed_path(source_dir, "sale_records"), store, SILVER, STREAM_HOURLY, checkpoint, ledger)
    store.point(SILVER, STREAM_HOURLY, committed_steps(spark, ledger)[-1].location)
    return store.read(SILVER, STREAM_HOURLY)
