"""Jobs over the sales feed: bronze ingest, validation, versions and reports.

The feed is dirty: exact repeated deliveries, corrected re-sends of a sale
(same ``sale_id``, later ``ingested_at``), late rows, NULLs and badly typed
text. The "current" state of the sales is the latest delivered version of
each ``sale_id``; the reports marked as such read those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import sales as ops
from strata.operators.as_of import with_value_as_of
from strata.operators.forecast import daily_demand
from strata.operators.ordering import quintile
from strata.operators.quality import with_missing_reason
from strata.operators.tables import BRONZE, QUARANTINE, SILVER, TableStore
from strata.operators.versions import exact_dedup, latest_per_key
from strata.plans.common import customer_feed, franchise_feed, sales_feed, store_for
from strata.session import materialise

# Columns a sale row must have to be usable, in the order reasons list them.
REQUIRED_SALE_COLUMNS = ["sale_id", "franchiseID", "city", "continent", "amount", "sold_at"]

BRONZE_SALES = "sale_records"
VALID_SALES = "sale_records_valid"
QUARANTINED_SALES = "sale_records"
CURRENT_SALES = "sales_current"

# First day of the demand forecast, in UTC, and its length.
FORECAST_FROM = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
FORECAST_DAYS = 28

# -- SQL statements of what the jobs return -----------------------------------

SALES_VALID_SQL = """
SELECT * FROM sale_records
WHERE sale_id IS NOT NULL AND franchiseID IS NOT NULL AND city IS NOT NULL
  AND continent IS NOT NULL AND amount IS NOT NULL AND sold_at IS NOT NULL
"""

SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, concat_ws(',',
      CASE WHEN sale_id IS NULL THEN 'sale_id' END,
      CASE WHEN franchiseID IS NULL THEN 'franchiseID' END,
      CASE WHEN city IS NULL THEN 'city' END,
      CASE WHEN continent IS NULL THEN 'continent' END,
      CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN sold_at IS NULL THEN 'sold_at' END) AS reason
  FROM sale_records) q
WHERE reason <> ''
"""

SALES_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM sale_records"

SALES_LATEST_SQL = """
SELECT * FROM sale_records
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
"""

SALES_BY_FRANCHISE_SQL = f"""
SELECT franchiseID, count(*) AS n_sales, sum(amount) AS total_amount,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM ({SALES_LATEST_SQL}) s GROUP BY franchiseID
"""

SALES_ENRICHED_SQL = f"""
SELECT s.sale_id, s.franchiseID, s.customerID, s.amount, s.sold_at,
       f.name AS franchise_name, f.country AS franchise_country, f.size AS franchise_size
FROM ({SALES_LATEST_SQL}) s
LEFT JOIN (SELECT DISTINCT franchiseID, name, country, size FROM franchise_feed) f
  ON s.franchiseID = f.franchiseID
"""

SALES_BY_COUNTRY_SIZE_SQL = f"""
SELECT franchise_country, franchise_size, count(*) AS n_sales, sum(amount) AS total_amount,
       count(DISTINCT franchiseID) AS n_franchises
FROM ({SALES_ENRICHED_SQL}) e GROUP BY franchise_country, franchise_size
"""

SALES_DAILY_CITY_SQL = f"""
SELECT city, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, count(*) AS n_sales,
       sum(amount) AS total_amount
FROM ({SALES_LATEST_SQL}) s GROUP BY ALL
"""

CLIENTS_PER_FRANCHISE_FROM_SALES_SQL = """
SELECT franchiseID, count(DISTINCT customerID) AS n_customers,
       count(*) FILTER (WHERE customerID IS NULL) AS n_anonymous_rows
FROM sale_records GROUP BY franchiseID
"""

SALES_TOP_FRANCHISES_SQL = f"""
SELECT franchise_country, CAST(rank AS INTEGER) AS rank, franchiseID, total_amount FROM (
  SELECT franchise_country, franchiseID, total_amount,
         row_number() OVER (PARTITION BY franchise_country
                            ORDER BY total_amount DESC, franchiseID ASC) AS rank
  FROM (SELECT franchise_country, franchiseID, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
        FROM ({SALES_ENRICHED_SQL}) e WHERE franchise_country IS NOT NULL
        GROUP BY franchise_country, franchiseID) t) r
WHERE rank <= 3
"""

SALES_CUSTOMER_TOTALS_SQL = f"""
SELECT customerID, count(*) AS n_sales, sum(amount) AS total_amount,
       count(DISTINCT franchiseID) AS n_franchises, min(sold_at) AS first_sold_at,
       max(sold_at) AS last_sold_at
FROM ({SALES_LATEST_SQL}) s WHERE customerID IS NOT NULL GROUP BY customerID
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT customerID,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sold_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY coalesce(total_amount, 0)) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM ({SALES_CUSTOMER_TOTALS_SQL}) t
"""

SALES_LATE_ARRIVAL_SQL = """
SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > sold_at + INTERVAL 1 HOUR) AS n_late,
       max(CAST(floor((epoch_us(ingested_at) - epoch_us(sold_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM sale_records GROUP BY ALL
"""

SALES_REFUNDS_BY_FRANCHISE_SQL = f"""
SELECT franchiseID, sale_month, n_sales, n_refunds, sales_amount, refund_amount,
       CASE WHEN sales_amount > 0 THEN -coalesce(refund_amount, 0) / sales_amount END AS refund_share
FROM (SELECT franchiseID, CAST(date_trunc('month', CAST(timezone('UTC', sold_at) AS DATE)) AS DATE) AS sale_month,
             count(*) AS n_sales, count(*) FILTER (WHERE amount < 0) AS n_refunds,
             sum(amount) FILTER (WHERE amount > 0) AS sales_amount,
             sum(amount) FILTER (WHERE amount < 0) AS refund_amount
      FROM ({SALES_LATEST_SQL}) s GROUP BY ALL) m
"""

# The record valid at the time of sale, found by ranking every version for every sale.
SALES_COUNTRY_FLOWS_SQL = f"""
WITH versions AS (SELECT DISTINCT customerID, updated_at, country FROM customer_feed WHERE customerID IS NOT NULL),
     placed AS (
  SELECT s.sale_id, s.customerID, s.franchiseID, s.amount, v.country AS customer_country
  FROM ({SALES_LATEST_SQL}) s LEFT JOIN versions v ON s.customerID = v.customerID
  WHERE s.customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY v.updated_at <= s.sold_at DESC,
            CASE WHEN v.updated_at <= s.sold_at THEN v.updated_at END DESC, v.updated_at ASC) = 1)
SELECT p.customer_country, f.country AS franchise_country, count(*) AS n_sales,
       count(DISTINCT p.customerID) AS n_customers, sum(p.amount) AS total_amount
FROM placed p LEFT JOIN (SELECT DISTINCT franchiseID, country FROM franchise_feed) f ON p.franchiseID = f.franchiseID
GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customerID, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS month
  FROM ({SALES_LATEST_SQL}) s WHERE customerID IS NOT NULL),
     cohorts AS (SELECT customerID, min(month) AS cohort_month FROM bought GROUP BY customerID),
     sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, b.month) AS INTEGER) AS months_since,
       count(*) AS n_customers, any_value(z.cohort_customers) AS cohort_customers,
       count(*) / any_value(z.cohort_customers) AS retention
FROM bought b JOIN cohorts c ON b.customerID = c.customerID JOIN sizes z ON c.cohort_month = z.cohort_month
GROUP BY c.cohort_month, months_since
"""


# -- jobs -----------------------------------------------------------------------

def sales_bronze_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite the bronze sales table with the feed, read against its declared schema.

    A source with other columns or types fails before anything is written;
    a rerun replaces the table with the same rows.
    """
    store = store_for(spark, store)
    return store.write_and_read(sales_feed(spark, source_dir), BRONZE, BRONZE_SALES)


def validate_sales(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the feed into a valid-rows table and a quarantine table with reasons.

    A row is valid when every required column has a value; any other row
    goes to quarantine with the names of its NULL required columns. Every
    input row lands in exactly one of the two tables, which are written by
    one job from one scan of the feed. Returns both, read back.
    """
    store = store_for(spark, store)
    feed = sales_feed(spark, source_dir)
    labelled = with_missing_reason(feed, REQUIRED_SALE_COLUMNS)
    store.write_split(
        labelled.withColumn("quarantined", F.col("reason").isNotNull()),
        "quarantined",
        {
            False: (SILVER, VALID_SALES, feed.columns),
            True: (QUARANTINE, QUARANTINED_SALES, feed.columns + ["reason"]),
        },
    )
    return store.read(SILVER, VALID_SALES), store.read(QUARANTINE, QUARANTINED_SALES)


def sales_validate(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The valid side of the sales validation."""
    return validate_sales(spark, source_dir, store)[0]


def sales_quarantine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The quarantined side of the sales validation, with the reason of each row."""
    return validate_sales(spark, source_dir, store)[1]


def sales_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed without exact repeated deliveries; corrected re-sends stay."""
    return exact_dedup(sales_feed(spark, source_dir))


def current_sales(sales: DataFrame) -> DataFrame:
    """The latest delivered version of each sale (greatest ``ingested_at`` per ``sale_id``)."""
    return latest_per_key(sales, ["sale_id"], ["ingested_at"])


def merge_current_sales(store: TableStore, sales: DataFrame) -> None:
    """Fold deliveries into the silver current-sales table; a newer ``ingested_at`` wins.

    The latest version over stored and new rows is the whole merge: one
    shuffle and no join. Folding the same deliveries twice, or an older
    delivery after a newer one, changes nothing.
    """
    if store.exists(SILVER, CURRENT_SALES):
        sales = store.read(SILVER, CURRENT_SALES).unionByName(sales)
    store.write(current_sales(sales), SILVER, CURRENT_SALES)


def sales_latest_version(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the silver current-sales table by the latest versions in the whole feed and read it back."""
    store = store_for(spark, store)
    return store.write_and_read(current_sales(sales_feed(spark, source_dir)), SILVER, CURRENT_SALES)


def _current(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Current sales with only the named columns, so that no others are read or shuffled."""
    return current_sales(sales_feed(spark, source_dir).select("sale_id", "ingested_at", *columns))


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = _current(spark, source_dir, "franchiseID", "customerID", "amount", "sold_at")
    return ops.enrich_with_franchise(sales, franchise_feed(spark, source_dir))


def _franchise_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales count and total per franchise, with the franchise's country and size."""
    totals = ops.franchise_amounts(_current(spark, source_dir, "franchiseID", "amount"))
    return ops.with_franchise(totals, franchise_feed(spark, source_dir))


def sales_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales count, total and first and last sale time per franchise."""
    return ops.franchise_totals(_current(spark, source_dir, "franchiseID", "amount", "sold_at"))


def sales_enriched_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current sale with its franchise's name, country and size (NULLs when unknown)."""
    return _enriched(spark, source_dir)


def sales_by_country_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales totals per franchise country and size."""
    return ops.country_size_totals(_franchise_totals(spark, source_dir))


def sales_daily_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales per recorded city and UTC sale date."""
    return ops.daily_city_totals(_current(spark, source_dir, "city", "amount", "sold_at"))


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current amounts per recorded continent."""
    return ops.amount_quantiles(_current(spark, source_dir, "continent", "amount"))


def sales_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct known customers per franchise, over all delivered rows."""
    return ops.distinct_customers_approx(sales_feed(spark, source_dir))


def clients_per_franchise_from_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buying customers and anonymous rows per franchise."""
    return ops.distinct_customers(sales_feed(spark, source_dir))


def sales_top_franchises_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three franchises with the highest current sales total in each franchise country."""
    return ops.top_franchises_per_country(_franchise_totals(spark, source_dir), 3)


def sales_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase history summary per known customer over current sales."""
    return ops.customer_totals(_current(spark, source_dir, "customerID", "franchiseID", "amount", "sold_at"))


def sales_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, late rows (over one hour) and longest delay per UTC sale date, all deliveries."""
    return ops.late_arrivals(sales_feed(spark, source_dir))


def silver_sales_frame(sales: DataFrame) -> DataFrame:
    """The four sale columns the lookup filter reads, every row kept."""
    return sales.select("sale_id", "city", "continent", "amount")



def sales_refunds_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds per franchise and UTC month over current sales, with the share of sales value refunded."""
    return ops.refunds_by_month(_current(spark, source_dir, "franchiseID", "amount", "sold_at"))


def _sales_of_known_customers(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return _current(spark, source_dir, "customerID", "sold_at", *columns).where("customerID IS NOT NULL")


def sales_country_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales by the customer's country at the time of sale and the franchise's country."""
    sales = _sales_of_known_customers(spark, source_dir, "franchiseID", "amount")
    placed = with_value_as_of(
        sales, "sold_at", customer_feed(spark, source_dir), "updated_at", "customerID", "country", "customer_country"
    )
    return ops.country_flows(placed, franchise_feed(spark, source_dir))


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers who bought again in each later month."""
    return ops.retention_cohorts(_sales_of_known_customers(spark, source_dir))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each customer bought.

    A customer's score grows with the share of all customers with a lower value.
    """
    totals = sales_customer_totals(spark, source_dir).select(
        "customerID", F.unix_micros("last_sold_at").alias("recency"), F.col("n_sales").alias("frequency"),
        F.coalesce("total_amount", F.lit(0)).alias("amount"),
    )
    totals = materialise(totals, "customer-values")
    return totals.select("customerID", *(quintile(totals, name).alias(f"{name}_score") for name in ("recency", "frequency", "amount")))


def sales_demand_forecast(spark: SparkSession, source_dir: str, known_until: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Units each franchise is expected to sell on each of the 28 days from ``known_until`` on.

    Only rows delivered before that time are used, and of each sale the latest
    version known by then.
    """
    known = sales_feed(spark, source_dir).where(F.col("ingested_at") < F.lit(known_until))
    known = known.select("sale_id", "ingested_at", "franchiseID", "quantity", "sold_at")
    expected = daily_demand(current_sales(known), known_until.date(), FORECAST_DAYS)
    # A franchise whose only sales moved to another one by a correction still gets its rows.
    days = F.explode(F.sequence(F.lit(known_until.date()), F.date_add(F.lit(known_until.date()), FORECAST_DAYS - 1)))
    every = known.select("franchiseID").distinct().withColumn("sale_date", days)
    return every.join(expected, ["franchiseID", "sale_date"], "left").fillna(0.0, ["forecast_units"])
