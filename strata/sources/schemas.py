"""Declared schemas of the raw feeds, as DDL strings.

A feed is read against its declared schema; a file whose columns or types
differ is rejected before anything is written (see ``strata.sources.feeds``).
"""

from pyspark.sql.types import StructType

# Sales feed: one row per delivered sale message.
SALE_RECORDS = (
    "sale_id bigint, customerID bigint, franchiseID bigint, city string, continent string, "
    "product string, quantity int, amount bigint, payment_method string, "
    "sold_at timestamp, ingested_at timestamp"
)

# Customer master data as exported by the source system.
CUSTOMER_FEED = (
    "customerID bigint, first_name string, last_name string, email_address string, "
    "phone_number string, address string, city string, state string, country string, "
    "continent string, postal_zip_code string, gender string, updated_at timestamp"
)

# Franchise master data.
FRANCHISE_FEED = (
    "franchiseID bigint, name string, city string, district string, country string, "
    "size string, longitude double, latitude double, opened_at timestamp"
)

# List of known cities with their country and continent.
GEO_LOOKUP = "city string, country string, continent string"

# Current client table, the target of the merges.
CLIENT_MASTER = "client_id bigint, name string, email string, city string"

# Change batches for the client table.
CLIENT_UPDATES = (
    "client_id bigint, name string, email string, city string, batch_id bigint, "
    "changed_at timestamp"
)

# Feed name -> declared schema; the feed files are named after these keys.
FEEDS = {
    "sale_records": SALE_RECORDS,
    "customer_feed": CUSTOMER_FEED,
    "franchise_feed": FRANCHISE_FEED,
    "geo_lookup": GEO_LOOKUP,
    "client_master": CLIENT_MASTER,
    "client_updates": CLIENT_UPDATES,
}


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)
