"""A small report over the quarantine rules of the sales feed and the client change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import key_problems, quarantined_rows
from strata.plans.client_merges import CLIENT_UPDATES_VALIDATE_SQL
from strata.plans.common import client_updates, sales_feed
from strata.plans.sales_feed import REQUIRED_SALE_COLUMNS, SALES_QUARANTINE_SQL

QUARANTINE_SUMMARY_SQL = f"""
SELECT 'sale_records' AS source, reason, count(*) AS n_rows
FROM ({SALES_QUARANTINE_SQL}) q
GROUP BY reason
UNION ALL
SELECT 'client_updates' AS source, reason, count(*) AS n_rows
FROM ({CLIENT_UPDATES_VALIDATE_SQL}) c
GROUP BY reason
"""


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per quarantine reason, for the sales feed and for the client change batches.

    Applies the same rules as the two validation jobs (required sale
    columns; NULL or repeated client keys within a batch) and counts the
    rows each reason sends to quarantine, without writing the tables.
    """
    sales = quarantined_rows(sales_feed(spark, source_dir), REQUIRED_SALE_COLUMNS)
    changes = key_problems(client_updates(spark, source_dir), "client_id", "batch_id").where(F.col("reason").isNotNull())

    def per_reason(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), "reason", "n_rows"
        )

    return per_reason(sales, "sale_records").unionByName(per_reason(changes, "client_updates"))
