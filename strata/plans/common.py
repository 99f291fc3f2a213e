"""Helpers shared by the jobs: the default table store and feed readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.tables import TableStore
from strata.sources import read_feed


def store_for(spark: SparkSession, store: TableStore | None) -> TableStore:
    """``store``, or one rooted at the session's warehouse directory."""
    return store if store is not None else TableStore(spark)


def sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales feed, one row per delivered sale message."""
    return read_feed(spark, source_dir, "sale_records")


def customer_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer master feed, all versions of every customer."""
    return read_feed(spark, source_dir, "customer_feed")


def franchise_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The franchise master feed."""
    return read_feed(spark, source_dir, "franchise_feed")


def geo_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city lookup: city, country and continent."""
    return read_feed(spark, source_dir, "geo_lookup")


def client_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current client table, the seed of the merges."""
    return read_feed(spark, source_dir, "client_master")


def client_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client change batches."""
    return read_feed(spark, source_dir, "client_updates")
