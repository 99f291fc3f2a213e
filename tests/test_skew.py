"""Hot keys: one franchise or country holding a third of all rows stays spread over tasks."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from strata.operators import kpi, sales
from strata.operators.versions import latest_per_key

def skewed_sales(spark, n: int = 30_000):
    """Made-up sales where franchise 1 holds a third of the rows and sale 7 is delivered 2,000 times."""
    base = spark.range(n).select(
        F.col("id").alias("sale_id"),
        (F.col("id") % 997).alias("customerID"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("franchiseID"),
        (F.col("id") % 100).alias("amount"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id")).alias("sold_at"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") + 60).alias("ingested_at"),
    )
    copies = spark.range(2_000).select(
        F.lit(7).cast("long").alias("sale_id"), F.lit(7).cast("long").alias("customerID"),
        F.lit(1).cast("long").alias("franchiseID"), F.lit(5).cast("long").alias("amount"),
        F.timestamp_seconds(F.lit(1_735_689_607)).alias("sold_at"),
        F.timestamp_seconds(F.lit(1_735_689_667)).alias("ingested_at"),
    )
    return base.unionByName(copies)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partial_before_shuffle(plan: str, function: str) -> bool:
    """A partial aggregate of ``function`` sits below the first exchange of its aggregation."""
    return re.search(rf"Exchange hashpartitioning[^\n]*\n(?:[^\n]*\n)*?[^\n]*partial_{function}", plan) is not None


def test_hot_keys_are_combined_before_the_shuffle(spark):
    df = skewed_sales(spark)
    assert partial_before_shuffle(plan_of(sales.franchise_totals(df)), "count")
    assert partial_before_shuffle(plan_of(sales.distinct_customers(df)), "count")
    assert partial_before_shuffle(plan_of(sales.distinct_customers_approx(df)), "hll_sketch_agg")
    assert partial_before_shuffle(plan_of(latest_per_key(df, ["sale_id"], ["ingested_at"])), "max")


def test_hot_key_results_are_exact(spark):
    df = skewed_sales(spark)
    latest = latest_per_key(df, ["sale_id"], ["ingested_at"])
    assert latest.count() == 30_000
    totals = {r.franchiseID: r.n_sales for r in sales.franchise_totals(df).collect()}
    assert totals[1] == 10_000 + 2_000


def test_hot_country_pairs_split_when_the_franchise_side_is_too_big(spark):
    """Beyond the broadcast threshold the pairs come from a sort-merge join whose hot partition is split."""
    clients = spark.range(60_000).select(
        F.col("id").alias("id_client"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("C"), (F.col("id") % 200).cast("string"))).alias("country"),
    )
    franchises = spark.range(400).select(
        F.col("id").alias("franchiseID"),
        F.when(F.col("id") % 200 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("C"), (F.col("id") % 200).cast("string"))).alias("country"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pairs = kpi.pair_by_key(clients, franchises, "country")
        got = len(pairs.collect())
        final = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    per_country_clients = {r.country: r["count"] for r in clients.groupBy("country").count().collect()}
    per_country_franchises = {r.country: r["count"] for r in franchises.groupBy("country").count().collect()}
    expected = sum(n * per_country_franchises.get(c, 0) for c, n in per_country_clients.items())
    assert got == expected
    assert "isFinalPlan=true" in final and "SortMergeJoin" in final and "skew=true" in final


def test_pairs_of_a_large_country_take_little_space(spark, scratch, monkeypatch):
    """Clients and franchises in several parts still all meet once; the stored pairs take under half a byte each."""
    monkeypatch.setattr(kpi, "CLIENTS_IN_PART", 1_000)
    n_clients, n_franchises = 2_000, 2_500
    clients = spark.range(n_clients).select(F.col("id").alias("id_client"), F.lit("Hot").alias("country"))
    franchises = spark.range(n_franchises).select(
        F.pmod(F.xxhash64("id"), F.lit(10**12)).alias("franchiseID"), F.lit("Hot").alias("country")
    )
    # Repeated rows on either side multiply; rows without a country pair with nothing.
    clients = clients.union(clients.where("id_client < 2")).union(spark.sql("SELECT -1L, CAST(NULL AS STRING)"))
    franchises = franchises.union(franchises.where(f"franchiseID = {franchises.first()[0]}"))
    franchises = franchises.union(spark.sql("SELECT -1L, CAST(NULL AS STRING)"))
    path = f"{tempfile.mkdtemp(prefix='pairs-', dir=scratch)}/pairs"
    kpi.pair_by_key(clients, franchises).write.parquet(path)
    pairs = spark.read.parquet(path)
    per_client = pairs.groupBy("id_client").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("franchiseID").alias("ids"))
    found = {r.id_client: (r.n, r.ids) for r in per_client.collect()}
    assert found == {i: ((n_franchises + 1) * (2 if i < 2 else 1), n_franchises) for i in range(n_clients)}
    files = [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")]
    assert sum(map(os.path.getsize, files)) < 0.5 * pairs.count()
