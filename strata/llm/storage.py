"""Reading the document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_root, run_id


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/strata-{name}-{run_id()}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage once and read it back.

    Cuts the lineage, and, unlike a cached table, survives the loss of any
    executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
