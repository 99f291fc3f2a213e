"""Aggregations over the sales feed.

All of them are grouped aggregations with map-side combining, including
the exact distinct counts (Spark first groups by the group key plus the
counted column, then counts) and the approximate ones (mergeable sketches
per task), so a franchise that sells a large share of all rows costs at
most one partial row per task and distinct value, never a whole group in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import utc_date, whole_seconds_between
from strata.functions.columns import MICROS_PER_HOUR
from strata.operators.kpi import approx_distinct, top_per_group

FRANCHISE_ATTRIBUTES = {"name": "franchise_name", "country": "franchise_country", "size": "franchise_size"}


def franchise_totals(sales: DataFrame) -> DataFrame:
    """Sales count, total and first and last sale time per franchise."""
    return sales.groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("amount").alias("total_amount"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )


def franchise_amounts(sales: DataFrame) -> DataFrame:
    """Sales count and total per franchise."""
    return sales.groupBy("franchiseID").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total_amount"))


def with_franchise(rows: DataFrame, franchises: DataFrame) -> DataFrame:
    """Each row with its franchise's name, country and size; NULLs for an unknown franchise.

    Repeated franchise rows are copies, so the franchise side is reduced to
    one row per id before the left join and never multiplies rows. Spark
    broadcasts that side while it is small in bytes; beyond that, adaptive
    execution splits the partition of a franchise with many rows.
    """
    one_per_id = franchises.select("franchiseID", *FRANCHISE_ATTRIBUTES).dropDuplicates(["franchiseID"])
    renamed = one_per_id.select("franchiseID", *[F.col(c).alias(alias) for c, alias in FRANCHISE_ATTRIBUTES.items()])
    return rows.join(renamed, on="franchiseID", how="left")


def enrich_with_franchise(sales: DataFrame, franchises: DataFrame) -> DataFrame:
    """Each sale with its franchise's name, country and size; see ``with_franchise``."""
    columns = ["sale_id", "franchiseID", "customerID", "amount", "sold_at"]
    return with_franchise(sales.select(*columns), franchises).select(*columns, *FRANCHISE_ATTRIBUTES.values())


def country_size_totals(per_franchise: DataFrame) -> DataFrame:
    """Sales, total and number of franchises per franchise country and size.

    ``per_franchise`` has one row per franchise with its ``n_sales`` and ``total_amount``.
    """
    return per_franchise.groupBy("franchise_country", "franchise_size").agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("total_amount").alias("total_amount"),
        F.count("franchiseID").alias("n_franchises"),
    )


def daily_city_totals(sales: DataFrame) -> DataFrame:
    """Sales and total per recorded city and UTC sale date."""
    return sales.groupBy("city", utc_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total_amount")
    )


def amount_quantiles(sales: DataFrame, group: str = "continent", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of non-NULL amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    rank error is at most n / ``accuracy`` and the values returned occur in
    the data.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = (
        sales.where(F.col("amount").isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return per.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_customers_approx(sales: DataFrame) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct known customers per franchise."""
    return sales.groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct("customerID").alias("n_customers"),
    )


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Exact distinct known customers and anonymous rows per franchise."""
    return sales.groupBy("franchiseID").agg(
        F.count_distinct("customerID").alias("n_customers"),
        F.count_if(F.col("customerID").isNull()).alias("n_anonymous_rows"),
    )


def top_franchises_per_country(per_franchise: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` franchises with the highest sales total in each franchise country.

    Totals treat a franchise whose amounts are all NULL as 0; ties go to the
    smaller franchise id.
    """
    totals = per_franchise.where(F.col("franchise_country").isNotNull()).select(
        "franchise_country", "franchiseID", F.coalesce("total_amount", F.lit(0)).alias("total_amount")
    )
    ranked = top_per_group(
        totals,
        ["franchise_country"],
        [F.col("total_amount").desc(), F.col("franchiseID").asc()],
        n,
    )
    return ranked.select("franchise_country", "rank", "franchiseID", "total_amount")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Purchase history summary per known customer."""
    return (
        sales.where(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("franchiseID").alias("n_franchises"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )


def late_arrivals(sales: DataFrame, lateness_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per UTC sale date: rows, rows ingested more than the lateness after sale, longest delay."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("sold_at")
    return sales.groupBy(utc_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(lateness_micros)).alias("n_late"),
        F.max(whole_seconds_between("sold_at", "ingested_at")).alias("max_delay_seconds"),
    )


def refunds_by_month(sales: DataFrame) -> DataFrame:
    """Sales, refunds (negative amounts) and the refunded share per franchise and UTC month.

    ``sales_amount`` sums the positive amounts and ``refund_amount`` the
    negative ones (so it is negative or NULL); ``refund_share`` is the
    refunded value over the sold value, NULL when nothing positive was sold.
    NULL amounts count as sales rows but in neither sum.
    """
    amount = F.col("amount")
    per_month = sales.groupBy("franchiseID", F.trunc(utc_date("sold_at"), "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(amount < 0).alias("n_refunds"),
        F.sum(F.when(amount > 0, amount)).alias("sales_amount"),
        F.sum(F.when(amount < 0, amount)).alias("refund_amount"),
    )
    share = F.when(F.col("sales_amount") > 0, -F.coalesce(F.col("refund_amount"), F.lit(0)) / F.col("sales_amount"))
    return per_month.withColumn("refund_share", share.cast("double"))


def country_flows(sales: DataFrame, franchises: DataFrame) -> DataFrame:
    """Sales, distinct customers and total per customer country and franchise country.

    ``sales`` has the customer's country as ``customer_country``. The sales are
    summed per customer and franchise before the franchise's country is looked up.
    """
    per_pair = sales.groupBy("customer_country", "franchiseID", "customerID").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total_amount")
    )
    return with_franchise(per_pair, franchises).groupBy("customer_country", "franchise_country").agg(
        F.sum("n_sales").alias("n_sales"),
        F.count_distinct("customerID").alias("n_customers"),
        F.sum("total_amount").alias("total_amount"),
    )


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month.

    ``sales`` has non-NULL ``customerID``s. A customer's sales are reduced to the
    months that have any, so a busy customer costs no more than others.
    """
    month = F.trunc(utc_date("sold_at"), "month")
    months = sales.groupBy("customerID").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers"))
    # Every customer of a cohort bought in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    counted = counts.withColumn("cohort_customers", everyone)
    return counted.withColumn("retention", F.col("n_customers") / F.col("cohort_customers"))
