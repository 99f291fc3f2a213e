"""Jobs over the customer feed: current versions, a column profile and customers who moved country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.quality import column_profile
from strata.operators.versions import latest_non_null_key
from strata.operators.tables import QUARANTINE, SILVER, TableStore
from strata.plans.common import customer_feed, geo_lookup, store_for
from strata.session import materialise

STANDARDIZED = "clients_standardized"
WITHOUT_COUNTRY = "customers_without_country"

CUSTOMER_LATEST_SQL = """
SELECT * FROM customer_feed WHERE customerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY updated_at DESC) = 1
"""


def _profile_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count(\"{c}\") AS n_null, "
        f"count(DISTINCT \"{c}\") AS n_distinct FROM customer_feed"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


CUSTOMER_FEED_COLUMNS = [
    "customerID", "first_name", "last_name", "email_address", "phone_number", "address", "city",
    "state", "country", "continent", "postal_zip_code", "gender", "updated_at",
]

CUSTOMER_FEED_PROFILE_SQL = _profile_sql(CUSTOMER_FEED_COLUMNS)

CUSTOMER_COUNTRY_MOVES_SQL = """
WITH versions AS (
  SELECT DISTINCT customerID, updated_at, country FROM customer_feed WHERE customerID IS NOT NULL),
     per_customer AS (
  SELECT customerID, count(*) AS n_versions,
         list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
         count(DISTINCT country) AS n_countries
  FROM versions GROUP BY customerID),
     latest AS (
  SELECT customerID, country AS latest_country FROM versions
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY updated_at DESC) = 1),
     earliest AS (
  SELECT customerID, country AS earliest_country FROM versions
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY updated_at ASC) = 1)
SELECT p.customerID, p.n_versions, p.countries, e.earliest_country, l.latest_country
FROM per_customer p JOIN earliest e ON p.customerID = e.customerID JOIN latest l ON p.customerID = l.customerID
WHERE p.n_countries >= 2
"""

_LOOKUP_COUNTRIES_SQL = """
SELECT lower(trim(country, ' ')) AS matched, min(country) AS country,
       CASE WHEN count(DISTINCT continent) = 1 THEN min(continent) END AS continent
FROM geo_lookup WHERE country IS NOT NULL GROUP BY matched
"""

CLIENTS_STANDARDIZED_SQL = f"""
SELECT c.customerID AS id_client, c.first_name, c.last_name, g.country,
       coalesce(g.continent, c.continent) AS continent
FROM ({CUSTOMER_LATEST_SQL}) c JOIN ({_LOOKUP_COUNTRIES_SQL}) g ON lower(trim(c.country, ' ')) = g.matched
"""

CUSTOMERS_WITHOUT_COUNTRY_SQL = f"""
SELECT * FROM ({CUSTOMER_LATEST_SQL}) c
WHERE country IS NULL OR lower(trim(country, ' ')) NOT IN (SELECT matched FROM ({_LOOKUP_COUNTRIES_SQL}) g)
"""


CUSTOMER_PERSON_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customerID, kind, lower(trim(value, ' ')) AS value FROM (
    SELECT customerID, 'email' AS kind, email_address AS value FROM customer_feed
    UNION ALL SELECT customerID, 'phone', phone_number FROM customer_feed) c
  WHERE customerID IS NOT NULL AND trim(value, ' ') <> ''),
     links AS (SELECT DISTINCT a.customerID AS a, b.customerID AS b FROM contacts a JOIN contacts b USING (kind, value)),
     reached AS (
  SELECT DISTINCT customerID AS a, customerID AS b FROM customer_feed WHERE customerID IS NOT NULL
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS customerID, min(b) AS person_id, count(*) AS n_customers FROM reached GROUP BY a
"""


def customer_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version (greatest ``updated_at``) of each customer; NULL ids are dropped."""
    return latest_non_null_key(customer_feed(spark, source_dir), "customerID", ["updated_at"])


def customer_feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of the raw customer feed."""
    return column_profile(customer_feed(spark, source_dir))


def customer_country_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose versions name two or more countries, with their earliest and latest country.

    Such a customer counts once in every country it names in the gold KPI
    over all versions, and only in its latest country in the KPI over latest
    versions; this report lists them. ``n_versions`` counts distinct
    ``updated_at`` values (repeated rows are copies). One grouped aggregation,
    combined map-side; the country set per customer is bounded by its
    versions.
    """
    feed = customer_feed(spark, source_dir).where(F.col("customerID").isNotNull())
    per_customer = feed.groupBy("customerID").agg(
        F.count_distinct("updated_at").alias("n_versions"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min(F.struct("updated_at", "country")).getField("country").alias("earliest_country"),
        F.max(F.struct("updated_at", "country")).getField("country").alias("latest_country"),
    )
    return per_customer.where(F.size("countries") >= 2)


def standardize_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the current customers into clean clients and a quarantine of those without a known country.

    Countries are compared with the lookup's after trimming spaces and
    lower-casing. A clean client carries the lookup's spelling (the smallest
    of several) and its continent, or the recorded continent where the lookup
    names none or several. Quarantined customers stay as they are. Both
    tables are written by one job; returns them, read back.
    """
    store = store_for(spark, store)
    plain = lambda country: F.lower(F.trim(country))
    continent = F.when(F.count_distinct("continent") == 1, F.min("continent"))
    known = geo_lookup(spark, source_dir).where("country IS NOT NULL").groupBy(plain("country").alias("_matched")).agg(
        F.min("country").alias("_country"), continent.alias("_continent")
    )
    customers = customer_latest_version(spark, source_dir)
    matched = customers.join(known, plain("country") == F.col("_matched"), "left")
    labelled = matched.withColumns(
        {
            "id_client": F.col("customerID"),
            "country": F.coalesce("_country", "country"),
            "continent": F.coalesce("_continent", "continent"),
            "quarantined": F.col("_matched").isNull(),
        }
    ).drop("_matched", "_country", "_continent")
    store.write_split(
        labelled,
        "quarantined",
        {
            False: (SILVER, STANDARDIZED, ["id_client", "first_name", "last_name", "country", "continent"]),
            True: (QUARANTINE, WITHOUT_COUNTRY, customers.columns),
        },
    )
    return store.read(SILVER, STANDARDIZED), store.read(QUARANTINE, WITHOUT_COUNTRY)


def clients_standardized(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current customers with country and continent as the lookup writes them."""
    return standardize_clients(spark, source_dir, store)[0]


def customer_person_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer account, found by shared e-mail addresses and phone numbers.

    Addresses and numbers of all versions count, compared without outer
    spaces and in lower case. Each account is linked only with the smallest one
    of each address or number, so a number that many share makes no pairs.
    ``person_id`` is the smallest account of the person.
    """
    feed = customer_feed(spark, source_dir).where("customerID IS NOT NULL")
    plain = lambda kind, name: F.struct(F.lit(kind).alias("kind"), F.lower(F.trim(name)).alias("value"))
    contact = F.explode(F.array(plain("email", "email_address"), plain("phone", "phone_number")))
    contacts = feed.select("customerID", contact.alias("contact")).select("customerID", "contact.*").where("value != ''").distinct()
    shared = contacts.groupBy("kind", "value").agg(F.min("customerID").alias("b"), F.max("customerID").alias("last")).where("b < last")
    links = contacts.join(shared, ["kind", "value"]).select(F.col("customerID").alias("a"), "b")
    found = materialise(connected_components(links), "persons")
    persons = found.join(found.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root").withColumnRenamed("node", "customerID")
    return feed.select("customerID").distinct().join(persons, "customerID", "left").select(
        "customerID", F.coalesce("root", "customerID").alias("person_id"), F.coalesce("n", F.lit(1)).cast("long").alias("n_customers")
    )
