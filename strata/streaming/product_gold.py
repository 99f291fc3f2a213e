"""The sales feed as a stream through bronze and silver to daily sales per product.

Two streams run one after the other. The first appends the feed to the bronze
table as it is. The second reads bronze and, for every micro-batch,

1. stores the *changes*: the sales of which a newer version arrived, each with
   the version that it replaces. Silver, the current version of every sale, is
   the latest of all stored changes;
2. adds the new versions to the daily totals per product and takes the
   replaced ones back. That is gold.

A total is therefore right after every micro-batch, however late a
correction comes. Both steps write a folder of their own per micro-batch and
build on the folders of the micro-batches before it. A micro-batch that runs
again after a stop finds what it has already written and leaves it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators.batches import Step, committed_steps, step_folder
from strata.operators.tables import BRONZE, GOLD, SILVER, TableStore
from strata.operators.versions import latest_per_key
from strata.plans.common import store_for
from strata.plans.sales_feed import SALES_LATEST_SQL
from strata.sources import feed_path, read_stream_declared
from strata.sources.schemas import SALE_RECORDS
from strata.streaming.folders import run_available, stream_folders
from strata.streaming.sales_streams import append_stream

BRONZE_TABLE = "sale_records_for_products"
SILVER_TABLE = "sales_current_stream"
GOLD_TABLE = "product_daily_sales"

# What a sale adds to a total. The replaced version's values are stored beside the new version.
COUNTED = ["product", "sold_at", "quantity", "amount"]
REPLACED = "struct<product:string,sold_at:timestamp,quantity:int,amount:bigint>"
CHANGES = f"{SALE_RECORDS}, replaced {REPLACED}"
TOTALS = "product string, sale_date date, n_sales bigint, units bigint, amounts bigint, n_amounts bigint"
# Micro-batches between two rewrites of the current sales as a whole, which keep lookups from reading ever more folders.
MERGE_EVERY = 50

SALES_STREAM_PRODUCT_GOLD_SQL = f"""
SELECT product, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, count(*) AS n_sales,
       sum(quantity) AS units, sum(amount) AS total_amount
FROM ({SALES_LATEST_SQL}) s GROUP BY ALL
"""


def changed_sales(batch: DataFrame, held: DataFrame) -> DataFrame:
    """The sales of which ``batch`` holds a newer version than ``held``, with what they replace.

    ``replaced`` holds the replaced version's counted columns, NULL for a new
    sale. Of ``held`` only the batch's own sales are looked up.
    """
    latest = latest_per_key(batch, ["sale_id"], ["ingested_at"])
    same = held.select("sale_id", "ingested_at", *COUNTED).join(latest.select("sale_id"), "sale_id", "left_semi")
    before = latest_per_key(same, ["sale_id"], ["ingested_at"]).select(
        "sale_id", F.col("ingested_at").alias("_held_at"), F.struct(*COUNTED).alias("replaced")
    )
    return latest.join(before, "sale_id", "left").where("_held_at IS NULL OR ingested_at > _held_at").drop("_held_at")


def _totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n_sales", "units", "amounts", "n_amounts")]
    return rows.groupBy("product", "sale_date").agg(*sums).where("n_sales > 0")


def _counted(sales: DataFrame, sign: int) -> DataFrame:
    """What each sale adds to its day's total, or takes from it."""
    return sales.select(
        "product",
        utc_date("sold_at").alias("sale_date"),
        F.lit(sign).cast("long").alias("n_sales"),
        (sign * F.coalesce("quantity", F.lit(0))).cast("long").alias("units"),
        (sign * F.coalesce("amount", F.lit(0))).cast("long").alias("amounts"),
        (sign * F.col("amount").isNotNull().cast("long")).alias("n_amounts"),
    )


def updated_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily totals with the changes' new versions added and the replaced ones taken back."""
    replaced = changes.where("replaced IS NOT NULL").select("replaced.*")
    # Summed before they meet the totals, so that a busy product or day is summed where its rows are.
    delta = _counted(changes, 1).unionByName(_counted(replaced, -1)).groupBy("product", "sale_date").agg(
        *[F.sum(c).alias(c) for c in ("n_sales", "units", "amounts", "n_amounts")]
    )
    return _totals(totals.unionByName(delta))


def gold_rows(totals: DataFrame) -> DataFrame:
    """The gold table's columns; a day without any known amount has no total."""
    amount = F.when(F.col("n_amounts") > 0, F.col("amounts")).alias("total_amount")
    return totals.select("product", "sale_date", "n_sales", "units", amount)


def _applied(steps: list[Step], epoch: int) -> bool:
    return any(s.kind == "epoch" and s.value == epoch for s in steps)


def _next(steps: list[Step]) -> int:
    return steps[-1].step + 1 if steps else 0


def _since_last_whole(steps: list[Step]) -> list[Step]:
    """The last rewrite of the current sales as a whole, if any, and all steps since."""
    return steps[max((i for i, s in enumerate(steps) if s.kind == "seed"), default=0) :]


def _stored_changes(spark: SparkSession, data: str) -> DataFrame:
    paths = [s.location for s in _since_last_whole(committed_steps(spark, f"{data}/changes"))]
    return spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)


def current_sales_of(spark: SparkSession, data: str) -> DataFrame:
    """Silver: the current version of every sale seen so far."""
    return latest_per_key(_stored_changes(spark, data).drop("replaced"), ["sale_id"], ["ingested_at"])


def daily_totals_of(spark: SparkSession, data: str) -> DataFrame:
    """Gold as it is after the last finished micro-batch, with the columns needed to go on."""
    steps = committed_steps(spark, f"{data}/totals")
    return spark.read.schema(TOTALS).parquet(steps[-1].location) if steps else spark.createDataFrame([], TOTALS)


def product_gold_stream(
    spark: SparkSession, bronze: str, store: TableStore, data: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Carry new bronze rows into the changes and totals under ``data``, and publish gold after every micro-batch.

    ``data`` and ``checkpoint`` belong together: restart with both, or start over with new ones.
    """
    changes_at, totals_at = f"{data}/changes", f"{data}/totals"

    def apply(batch: DataFrame, epoch: int) -> None:
        steps = committed_steps(spark, changes_at)
        if not _applied(steps, epoch):
            if len(_since_last_whole(steps)) > MERGE_EVERY:
                whole = current_sales_of(spark, data).withColumn("replaced", F.lit(None).cast(REPLACED))
                whole.write.parquet(step_folder(changes_at, _next(steps), "seed"))
                steps = committed_steps(spark, changes_at)
            changed = changed_sales(batch, _stored_changes(spark, data))
            changed.write.parquet(step_folder(changes_at, _next(steps), "epoch", epoch))
            steps = committed_steps(spark, changes_at)
        done = committed_steps(spark, totals_at)
        if not _applied(done, epoch):
            changes = spark.read.schema(CHANGES).parquet(next(s.location for s in steps if s.kind == "epoch" and s.value == epoch))
            totals = updated_totals(daily_totals_of(spark, data), changes)
            totals.write.parquet(step_folder(totals_at, _next(done), "epoch", epoch))
        store.write(gold_rows(daily_totals_of(spark, data)), GOLD, GOLD_TABLE)

    stream = read_stream_declared(spark, bronze, SALE_RECORDS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), checkpoint)


def sales_stream_product_gold(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, restart: bool = False
) -> DataFrame:
    """Stream the sales feed into bronze, silver and gold tables; returns gold, the daily sales per product.

    A later run on the same folder goes on where the last one stopped; ``restart=True`` starts over.
    """
    store = store_for(spark, store)
    checkpoint, bronze = stream_folders(spark, store, BRONZE, BRONZE_TABLE, source_dir, "sale_records", restart)
    append_stream(spark, feed_path(source_dir, "sale_records"), bronze, checkpoint)
    store.point(BRONZE, BRONZE_TABLE, bronze)
    data = f"{store.table_root(SILVER, SILVER_TABLE)}/{bronze.rsplit('/', 1)[1]}"
    product_gold_stream(spark, bronze, store, data, f"{checkpoint}-products")
    store.write(current_sales_of(spark, data), SILVER, SILVER_TABLE)
    return store.write_and_read(gold_rows(daily_totals_of(spark, data)), GOLD, GOLD_TABLE)
