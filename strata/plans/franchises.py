"""Jobs over the franchise feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.nearest import nearest_other
from strata.plans.common import franchise_feed


def franchise_nearest_neighbour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest other franchise of each franchise and its distance, to find stores that compete for clients.

    Franchises without valid coordinates are left out. ``distance_km`` is along
    the surface of the globe.
    """
    located = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    feed = franchise_feed(spark, source_dir).select("franchiseID", "longitude", "latitude")
    franchises = feed.where(located).dropDuplicates(["franchiseID"])
    return nearest_other(franchises, "franchiseID", "longitude", "latitude").select(
        "franchiseID", F.col("nearest").alias("nearest_franchiseID"), "distance_km"
    )
