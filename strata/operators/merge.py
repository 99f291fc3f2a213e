"""Keyed merges of a change set into a table: insert-only and upsert.

The semantics follow SQL ``MERGE ... ON t.key = s.key``:

* columns are matched by name; a missing source column is an error and an
  extra one is ignored;
* NULL keys never match, so such source rows are always inserted;
* an upsert copies every source value, NULLs included, into a matched row,
  and two source rows matching one target row are an error raised before
  anything is written;
* insert-only adds the source rows that match nothing and leaves matched
  rows alone.

Every merge is computed as one DataFrame labelled with each row's outcome
('kept', 'unchanged', 'updated', 'inserted'), then written as a new table
version (see ``strata.operators.tables``); the row counts are observed during
that write rather than by a second pass.

Join shape: for a single batch, target keys are semi-joined with the change
set's keys, the change set is anti-joined against the few keys that match, and
the target is left-joined with the change set. Spark broadcasts the change set
when it is small in bytes, and the target is then only scanned. A backfill,
whose changes are about as many as the target's rows, uses one full outer join
instead, so that each side is read and shuffled once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.errors import MergeCardinalityError
from strata.functions import cols_equal_null_safe
from strata.operators.conform import require_columns
from strata.operators.tables import TableStore
from strata.operators.versions import latest_per_key

OUTCOME = "outcome"
KEPT, UNCHANGED, UPDATED, INSERTED = "kept", "unchanged", "updated", "inserted"

METRICS_SCHEMA = (
    "num_affected_rows bigint, num_updated_rows bigint, num_deleted_rows bigint, num_inserted_rows bigint"
)


def align_source(source: DataFrame, columns: list[str]) -> DataFrame:
    """The source's columns named in ``columns``, in that order; extra ones dropped."""
    require_columns(source, columns, what="merge source")
    return source.select(*columns)


def _non_null(keys: list[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}{k}").isNotNull()
    return cond


def matched_target_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct target keys that some source row matches."""
    source_keys = source.where(_non_null(keys)).select(*keys)
    return target.select(*keys).join(source_keys, on=keys, how="left_semi").distinct()


def unmatched_source_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is NULL or equals no target key, each as often as it occurs."""
    return source.join(matched_target_keys(target, source, keys), on=keys, how="left_anti")


def repeated_matching_keys(
    target: DataFrame, source: DataFrame, keys: list[str], group: list[str] | None = None
) -> DataFrame:
    """Source keys that occur two or more times (per ``group``) and match a target row.

    Columns: ``group``, ``keys`` and ``n_rows``, the number of source rows.
    These are the keys that make an upsert fail.
    """
    group = group or []
    repeated = (
        source.where(_non_null(keys))
        .groupBy(*group, *keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )
    repeated_keys = repeated.select(*keys).distinct()
    matched = target.select(*keys).join(repeated_keys, on=keys, how="left_semi").distinct()
    return repeated.join(matched, on=keys, how="left_semi").select(*group, *keys, "n_rows")


def check_cardinality(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise ``MergeCardinalityError`` if two source rows match one target row."""
    violations = repeated_matching_keys(target, source, keys)
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise MergeCardinalityError(
            f"several source rows match one target row for key(s) {keys}: {shown}"
        )


def insert_only_plan(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows unchanged ('kept') plus unmatched source rows ('inserted')."""
    columns = target.columns
    source = align_source(source, columns)
    kept = target.withColumn(OUTCOME, F.lit(KEPT))
    inserted = unmatched_source_rows(target, source, keys).withColumn(OUTCOME, F.lit(INSERTED))
    return kept.unionByName(inserted)


def upsert_plan(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    apply_if: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """The merged rows of an upsert, each with its outcome.

    A target row matched by a source row takes all the source's values
    ('updated', or 'unchanged' when every value is equal, NULLs equal); an
    unmatched one is 'kept'; unmatched source rows are 'inserted'.
    ``apply_if(t, s)``, given accessors for the target's and the source's
    columns, can veto an update: a matched row where it is false stays as it
    was and is labelled 'kept'. The source must not have two rows for one
    matched target key (see ``check_cardinality``).
    """
    columns = target.columns
    source = align_source(source, columns)
    values = [c for c in columns if c not in keys]

    t = target.alias("t")
    s = source.withColumn("_matched", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "left")

    def tcol(c: str) -> Column:
        return F.col(f"t.{c}")

    def scol(c: str) -> Column:
        return F.col(f"s.{c}")

    take = F.col("s._matched").isNotNull()
    if apply_if is not None:
        take = take & F.coalesce(apply_if(tcol, scol), F.lit(False))
    same = cols_equal_null_safe([(tcol(c), scol(c)) for c in values])
    outcome = F.when(~take, F.lit(KEPT)).when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATED))
    updated = joined.select(
        *[tcol(k).alias(k) for k in keys],
        *[F.when(take, scol(c)).otherwise(tcol(c)).alias(c) for c in values],
        outcome.alias(OUTCOME),
    ).select(*columns, OUTCOME)

    inserted = unmatched_source_rows(target, source, keys).withColumn(OUTCOME, F.lit(INSERTED))
    return updated.unionByName(inserted)


def backfill_plan(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The merged rows of an upsert, as ``upsert_plan`` gives them, from one full outer join."""
    columns = target.columns
    t = target.withColumn("_held", F.lit(True)).alias("t")
    s = align_source(source, columns).withColumn("_changed", F.lit(True)).alias("s")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    changed = F.col("s._changed").isNotNull()
    same = cols_equal_null_safe([(F.col(f"t.{c}"), F.col(f"s.{c}")) for c in columns if c not in keys])
    outcome = (
        F.when(~changed, F.lit(KEPT)).when(F.col("t._held").isNull(), F.lit(INSERTED)).when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATED))
    )
    return joined.select(*[F.when(changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns], outcome.alias(OUTCOME))


@dataclass(frozen=True)
class MergeResult:
    """What a merge did: the new version's folder and the row counts."""

    path: str
    num_updated_rows: int
    num_inserted_rows: int
    num_deleted_rows: int = 0

    @property
    def num_affected_rows(self) -> int:
        return self.num_updated_rows + self.num_deleted_rows + self.num_inserted_rows

    def metrics(self) -> dict[str, int]:
        return {
            "num_affected_rows": self.num_affected_rows,
            "num_updated_rows": self.num_updated_rows,
            "num_deleted_rows": self.num_deleted_rows,
            "num_inserted_rows": self.num_inserted_rows,
        }


def metrics_frame(spark: SparkSession, result: MergeResult) -> DataFrame:
    """The merge's row counts as a one-row DataFrame."""
    m = result.metrics()
    return spark.createDataFrame(
        [(m["num_affected_rows"], m["num_updated_rows"], m["num_deleted_rows"], m["num_inserted_rows"])],
        METRICS_SCHEMA,
    )


def count_outcomes(plan: DataFrame, name: str) -> tuple[DataFrame, Callable[[str], MergeResult]]:
    """The plan with its outcomes counted while it is written, and what gives the result afterwards."""
    obs = Observation(f"merge_{name}_{uuid.uuid4().hex[:8]}")
    observed = plan.observe(
        obs,
        F.count_if(F.col(OUTCOME).isin(UPDATED, UNCHANGED)).alias("updated"),
        F.count_if(F.col(OUTCOME) == INSERTED).alias("inserted"),
    )

    def result(path: str) -> MergeResult:
        got = obs.get
        return MergeResult(path=path, num_updated_rows=int(got["updated"] or 0), num_inserted_rows=int(got["inserted"] or 0))

    return observed, result


def write_plan(store: TableStore, layer: str, table: str, plan: DataFrame, path: str | None = None) -> MergeResult:
    """Write a labelled merge plan as the table's new version, counting outcomes on the way."""
    observed, result = count_outcomes(plan, table)
    return result(store.write(observed.drop(OUTCOME), layer, table, path=path))


def merge_into(
    store: TableStore,
    layer: str,
    table: str,
    source: DataFrame,
    keys: list[str],
    update_matched: bool = True,
    apply_if=None,
    source_keys_unique: bool = False,
    backfill: bool = False,
    path: str | None = None,
) -> MergeResult:
    """Merge ``source`` into the stored table on ``keys``, replacing it atomically.

    ``update_matched=True`` is an upsert (``WHEN MATCHED UPDATE SET * WHEN NOT
    MATCHED INSERT *``); ``False`` is insert-only (``WHEN NOT MATCHED INSERT
    *``). Missing source columns and, for an upsert, several source rows per
    target row raise before anything is written.

    ``source_keys_unique=True`` states that the source holds at most one row
    per non-NULL key (for instance because it was reduced to the latest
    change per key), which makes that check unnecessary. ``backfill=True``
    merges by one full outer join, for a source about as large as the table.
    ``path`` names the new version's folder.
    """
    target = store.read(layer, table)
    source = align_source(source, target.columns)
    if update_matched:
        if not source_keys_unique:
            check_cardinality(target, source, keys)
        plan = backfill_plan(target, source, keys) if backfill else upsert_plan(target, source, keys, apply_if=apply_if)
    else:
        plan = insert_only_plan(target, source, keys)
    return write_plan(store, layer, table, plan, path=path)


def latest_changes(
    changes: DataFrame, key: str, order: list[str], tie_break: list[str]
) -> DataFrame:
    """One change per non-NULL key, the greatest by ``order`` then ``tie_break`` (NULL lowest).

    NULL-key rows are kept as they are, one per source row.
    """
    keyed = latest_per_key(changes.where(F.col(key).isNotNull()), [key], order + tie_break)
    return keyed.unionByName(changes.where(F.col(key).isNull()))
