"""Keeping the client table current from the change feed read as a stream.

Each micro-batch is reduced to the latest change per client (greatest
``batch_id``, ``changed_at``, then ``city``, ``email``, ``name``, NULL lowest) and
upserted into the table, applied only where it is newer than the change the
table already holds for that client. The table stores that order as two
extra columns (``applied_batch_id``, ``applied_changed_at``), so the final
table does not depend on micro-batch boundaries or arrival order: it is the
latest change per client, or the seed row of a client that never changed.
NULL-key rows are inserted once each.

Exactly-once across restarts: ``foreachBatch`` may run a micro-batch again
after a failure, so every micro-batch writes its table version into a ledger
folder under a name that carries the micro-batch id (see
``strata.operators.batches``); a micro-batch whose version is already
committed there is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import committed_steps, step_folder
from strata.operators.merge import latest_changes, merge_into
from strata.operators.tables import SILVER, TableStore
from strata.plans.common import client_master, store_for
from strata.sources import feed_path, read_stream_declared
from strata.sources.schemas import CLIENT_UPDATES
from strata.streaming.folders import run_available, stream_folders

KEY = "client_id"
CLIENT_COLUMNS = ["client_id", "name", "email", "city"]
APPLIED = ["applied_batch_id", "applied_changed_at"]
STREAM_TARGET = "client_master_stream"


def _newer(t, s):
    """The change is newer than the one the table row holds."""
    def order(c):
        return F.struct(c("applied_batch_id"), c("applied_changed_at"), c("city"), c("email"), c("name"))

    return order(s) > order(t)


def _has_started(spark: SparkSession, checkpoint: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(st.getPath().getName().isdigit() for st in fs.listStatus(path))


def upsert_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    layer: str,
    table: str,
    seed: DataFrame,
    checkpoint: str,
    ledger: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply the change stream at ``source`` to ``layer.table``, seeded from ``seed`` once.

    ``checkpoint`` and ``ledger`` belong together: restart with both, or start
    over with new ones.
    """
    done = committed_steps(spark, ledger)
    if any(s.kind == "epoch" for s in done) and not _has_started(spark, checkpoint):
        # Micro-batch ids restart at 0 with a new checkpoint, so the ledger's
        # record of applied micro-batches would be misread.
        raise ValueError(f"ledger {ledger} holds micro-batches of another checkpoint than {checkpoint}")
    if not done:
        seeded = seed.select(
            *CLIENT_COLUMNS, F.lit(None).cast("bigint").alias(APPLIED[0]), F.lit(None).cast("timestamp").alias(APPLIED[1])
        )
        store.write(seeded, layer, table, path=step_folder(ledger, 0, "seed"))
    else:
        store.point(layer, table, done[-1].location)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        steps = committed_steps(spark, ledger)
        if any(s.kind == "epoch" and s.value == epoch_id for s in steps):
            store.point(layer, table, steps[-1].location)
            return
        latest = latest_changes(batch, KEY, ["batch_id", "changed_at"], ["city", "email", "name"])
        changes = latest.select(
            *CLIENT_COLUMNS, F.col("batch_id").alias(APPLIED[0]), F.col("changed_at").alias(APPLIED[1])
        )
        merge_into(
            store, layer, table, changes, [KEY], apply_if=_newer, source_keys_unique=True,
            path=step_folder(ledger, steps[-1].step + 1, "epoch", epoch_id),
        )

    stream = read_stream_declared(spark, source, CLIENT_UPDATES, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), checkpoint)


def client_updates_stream_upsert(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, restart: bool = False
) -> DataFrame:
    """Stream the change feed into a client table seeded from the client master; read it back.

    A later run on the same folder goes on where the last one stopped; ``restart=True`` starts over.
    """
    store = store_for(spark, store)
    checkpoint, ledger = stream_folders(spark, store, SILVER, STREAM_TARGET, source_dir, "client_updates", restart)
    upsert_stream(
        spark,
        feed_path(source_dir, "client_updates"),
        store,
        SILVER,
        STREAM_TARGET,
        client_master(spark, source_dir),
        checkpoint,
        ledger,
    )
    return store.read(SILVER, STREAM_TARGET).select(*CLIENT_COLUMNS)
