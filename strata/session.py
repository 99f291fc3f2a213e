"""Session helpers: building a session and locating shared storage.

Jobs never pick a machine-local folder themselves. Tables live under the
session's warehouse directory (``spark.sql.warehouse.dir``) and streaming
checkpoints under the session's checkpoint directory (``spark.checkpoint.dir``),
both of which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution re-plans joins and shuffle partition counts from
    runtime sizes, splits skewed join partitions, and the session time zone is
    pinned to UTC so that printed timestamps match the stored instants.
    Extra settings are passed as a mapping, e.g.
    ``build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, where tables are stored."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Reads ``spark.checkpoint.dir``. Where it is unset, checkpoints go to a
    ``_checkpoints`` folder under the warehouse directory, which is shared
    storage on a cluster, and the setting is filled in with that folder.
    """
    sc = spark.sparkContext
    conf_value = sc.getConf().get("spark.checkpoint.dir")
    if conf_value:
        return conf_value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def source_id(*parts: str) -> str:
    """A short id that is always the same for the same paths and names."""
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:12]


def run_id() -> str:
    """A short unique id for folders made by one run of a job."""
    return uuid.uuid4().hex[:12]


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint directory and read it back.

    Later steps start from the files, so the loss of an executor costs no
    earlier step.
    """
    path = f"{checkpoint_root(df.sparkSession)}/strata/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
