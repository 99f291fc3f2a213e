"""Applying change batches to a table in order, resumable after a stop.

Each batch becomes one upsert and one new table version. The versions are
written inside a ledger folder, one sub-folder per step, named after the step
and what it applied (``step-00000003-batch-7``). Spark commits a folder's files
and its ``_SUCCESS`` marker only when the whole write succeeded, so the
committed step folders are the record of applied batches: no separate log is
written. A run first points the table at the last committed step and then
applies only the batches with no committed step, so a run that stopped
anywhere (even between writing a version and repointing the table) resumes at
the first unapplied batch and never applies one twice.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import MergeResult, merge_into
from strata.operators.tables import TableStore
from strata.operators.versions import latest_per_key

_STEP = re.compile(r"^step-(\d{8})-(seed|batch|epoch)(?:-(-?\d+))?(?:-try[0-9a-f]+)?$")


@dataclass(frozen=True)
class Step:
    """One committed step of a ledger: its number, what it applied and its table version."""

    step: int
    kind: str
    value: int | None
    location: str


def step_folder(ledger: str, step: int, kind: str, value: int | None = None) -> str:
    """A fresh folder for a step's table version inside the ledger.

    Every attempt has its own, so what a stopped write left behind is never in the way.
    """
    suffix = "" if value is None else f"-{value}"
    return f"{ledger.rstrip('/')}/step-{step:08d}-{kind}{suffix}-try{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_steps(spark: SparkSession, ledger: str) -> list[Step]:
    """Committed steps of the ledger, in step order; empty when there are none."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if conf.get("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").lower() != "true":
        raise ValueError("resumable batches need mapreduce.fileoutputcommitter.marksuccessfuljobs=true")
    root, fs = _fs(spark, ledger)
    if not fs.exists(root):
        return []
    steps = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        match = _STEP.match(status.getPath().getName())
        if not match:
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            value = int(match.group(3)) if match.group(3) is not None else None
            steps.append(Step(int(match.group(1)), match.group(2), value, status.getPath().toString()))
    return sorted(steps, key=lambda s: s.step)


def apply_batches_in_order(
    store: TableStore,
    layer: str,
    table: str,
    seed: DataFrame,
    changes: DataFrame,
    key: str,
    batch_col: str,
    order: list[str],
    tie_break: list[str],
    ledger: str,
) -> list[MergeResult]:
    """Upsert each batch of ``changes`` into the table, in ascending ``batch_col``.

    Within a batch, rows with the same non-NULL key are reduced to the one
    greatest by ``order`` then ``tie_break`` (NULL lowest); NULL-key rows are
    all inserted. A change is applied only if it is newer than the one the row
    holds, by ``batch_col`` and ``order``, which the table keeps in ``applied_``
    columns; so a batch that arrives late changes nothing that a later one set.
    The table is seeded from ``seed`` on the first run only.
    Returns the results of the batches applied by this call.
    """
    spark = store.spark
    done = committed_steps(spark, ledger)
    marks = [f"applied_{c}" for c in (batch_col, *order)]
    if not done:
        types = changes.select(batch_col, *order).dtypes
        unchanged = [F.lit(None).cast(kind).alias(mark) for mark, (_, kind) in zip(marks, types, strict=True)]
        store.write(seed.select("*", *unchanged), layer, table, path=step_folder(ledger, 0, "seed"))
        done = committed_steps(spark, ledger)
    else:
        store.point(layer, table, done[-1].location)
    applied = {s.value for s in done if s.kind == "batch"}
    step = done[-1].step
    columns = [c for c in store.read(layer, table).columns if c not in marks]

    batch_ids = [r[0] for r in changes.select(batch_col).distinct().orderBy(batch_col).collect()]
    pending = [b for b in batch_ids if b not in applied]
    if not pending:
        return []
    # Reduce every pending batch in one aggregation (one shuffle of the
    # changes instead of one per batch) and store it partitioned by batch, so
    # each upsert below reads only its own partition.
    reduced_path = f"{ledger.rstrip('/')}/pending-{uuid.uuid4().hex[:12]}"
    pending_rows = changes.where(F.col(batch_col).isin(pending))
    keyed = latest_per_key(pending_rows.where(F.col(key).isNotNull()), [batch_col, key], order + tie_break)
    nulls = pending_rows.where(F.col(key).isNull())
    keyed.unionByName(nulls).select(*dict.fromkeys([*columns, *order]), batch_col).write.partitionBy(batch_col).parquet(reduced_path)
    reduced = spark.read.parquet(reduced_path)

    def newer(t, s):
        """The change is newer than the one the row holds, which a late batch's isn't."""
        place = lambda side: F.struct(*[side(c) for c in marks + tie_break])
        return place(s) > place(t)

    results = []
    for batch_id in pending:
        rows = reduced.where(F.col(batch_col) == F.lit(batch_id)).select(
            *columns, *[F.col(c).alias(mark) for c, mark in zip((batch_col, *order), marks, strict=True)]
        )
        step += 1
        result = merge_into(
            store, layer, table, rows, [key], source_keys_unique=True,
            apply_if=newer, path=step_folder(ledger, step, "batch", batch_id),
        )
        results.append(result)
    # The reduced changes were made by this run and are no longer needed.
    folder, fs = _fs(spark, reduced_path)
    fs.delete(folder, True)
    return results


def ordered_batch_metrics(target: DataFrame, changes: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Row counts each batch's upsert reports when the batches are applied in order.

    Computed in one pass instead of by applying the batches: within a batch
    the changes are reduced to one per non-NULL key, a key is matched when
    the target holds it or an earlier batch inserted it, matched keys update
    as many rows as the target holds for them (one if an earlier batch
    inserted it), other keys insert one row, and every NULL-key row is
    inserted. Columns: ``batch_col``, then the four merge counts.
    """
    keyed = changes.where(F.col(key).isNotNull()).select(batch_col, key).distinct()
    first = keyed.groupBy(key).agg(F.min(batch_col).alias("_first"))
    held = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_held"))
    labelled = keyed.join(first, key).join(held, key, "left")
    updated = (
        F.when(F.col("_held").isNotNull(), F.col("_held"))
        .when(F.col(batch_col) > F.col("_first"), F.lit(1))
        .otherwise(F.lit(0))
    )
    inserted = F.when(F.col("_held").isNull() & (F.col(batch_col) == F.col("_first")), F.lit(1)).otherwise(F.lit(0))
    per_batch = labelled.groupBy(batch_col).agg(
        F.sum(updated).cast("long").alias("_updated"), F.sum(inserted).cast("long").alias("_inserted")
    )
    null_rows = changes.where(F.col(key).isNull()).groupBy(batch_col).agg(F.count(F.lit(1)).alias("_null_rows"))
    batches = changes.select(batch_col).distinct()
    joined = batches.join(per_batch, batch_col, "left").join(null_rows, batch_col, "left")
    upd = F.coalesce(F.col("_updated"), F.lit(0))
    ins = F.coalesce(F.col("_inserted"), F.lit(0)) + F.coalesce(F.col("_null_rows"), F.lit(0))
    return joined.select(
        batch_col,
        (upd + ins).cast("long").alias("num_affected_rows"),
        upd.cast("long").alias("num_updated_rows"),
        F.lit(0).cast("long").alias("num_deleted_rows"),
        ins.cast("long").alias("num_inserted_rows"),
    )
