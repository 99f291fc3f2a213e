"""A client-like table in key buckets, with a log of its versions.

A merge into a plain Parquet table writes the whole table again. Here the rows
are spread over buckets by their key, and a merge reads and writes only the
buckets that its changes fall into. Every change, in this order,

1. writes its buckets to a fresh folder;
2. adds one row to the log: the version, what was done, the row counts, and
   for each bucket the folders that now hold it;
3. points the catalog's view of the table at those folders.

The log row makes the version. Before it is there, readers see the old
folders, afterwards the new ones, and a change that stopped halfway has left
nothing but an unused folder. There is no version without its row counts. The
log is an ordinary Parquet table, so a later session finds the table and its
history without the catalog's help. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import merge as ops
from strata.operators.tables import TableStore, sql_ident

_LOG = (
    "version bigint, operation string, step string, n_rows bigint, num_affected_rows bigint, num_updated_rows bigint, "
    "num_deleted_rows bigint, num_inserted_rows bigint, columns string, buckets int, folders map<int, array<string>>"
)
LOG_COLUMNS = ["version", "operation", "n_rows", "num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"]

# A bucket is the least that an upsert writes, so a table gets more of them the larger it is.
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS, MOST_BUCKETS = 8, 4096
# A bucket spread over more folders than this is written as one when rows are next added to it.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class Version:
    """One version of the table: its number, rows and columns, how many buckets there are, and where they lie."""

    version: int
    n_rows: int
    columns: str
    buckets: int
    folders: dict[int, list[str]]


class KeyedTable:
    """The table ``layer.table`` of a store, kept in buckets of ``keys``.

    ``root`` is the folder of its log and data, by default one that belongs to
    the table. ``restart=True`` leaves the present log and starts a new one.
    """

    def __init__(self, store: TableStore, layer: str, table: str, keys: list[str], root: str | None = None, restart: bool = False):
        self.store, self.spark = store, store.spark
        self.layer, self.table, self.keys = layer, table, keys
        base = f"{store.table_root(layer, table)}/keyed"
        self.root = root or self._generation(base, restart)
        rows = self._log().select("version", "n_rows", "columns", "buckets", "folders", "step").collect()  # one per version
        self.steps = {row["step"] for row in rows} - {None}
        self.current = Version(*max(rows, key=lambda row: row["version"])[:5]) if rows else None
        if self.current is not None:
            self._publish()

    # -- folders and log ----------------------------------------------------
    def _names(self, folder: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def _generation(self, base: str, restart: bool) -> str:
        """The newest log's folder or, to start over, the next one."""
        found = [name for name in self._names(base) if name.isdigit()]
        number = int(found[-1]) + restart if found else 0
        return f"{base}/{number:08d}"

    def _log(self) -> DataFrame:
        if not any(name.endswith(".parquet") for name in self._names(f"{self.root}/log")):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")

    def log(self) -> DataFrame:
        """One row per version: what was done, the table's rows afterwards, and a merge's row counts."""
        return self._log().select(*LOG_COLUMNS)

    # -- reading --------------------------------------------------------------
    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The current version, or only some of its buckets."""
        paths = [f"{self.root}/{f}" for b, folders in self.current.folders.items() if buckets is None or b in buckets for f in folders]
        if not paths:
            return self.spark.createDataFrame([], self.current.columns)
        return self.spark.read.schema(self.current.columns).parquet(*paths)

    def _publish(self) -> None:
        """Let the table's name in the catalog, and its log's, show the current version."""
        self.store.ensure_layers(self.layer)
        name = self.store.name(self.layer, self.table)
        if self.store.exists(self.layer, self.table):
            known = self.spark.catalog.getTable(f"{self.store.schema(self.layer)}.{self.table}")
            if known.tableType != "VIEW":
                self.spark.sql(f"DROP TABLE {name}")
        folders = ",".join(f for held in self.current.folders.values() for f in held)
        fields = self.read(set()).schema.fields
        if folders:
            query = f"SELECT {', '.join(sql_ident(f.name) for f in fields)} FROM parquet.`{self.root}/{{{folders}}}`"
        else:
            query = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {sql_ident(f.name)}' for f in fields)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        log = f"{self.table}_log"
        if (self.store.location(self.layer, log) or "").endswith(f"{self.root}/log"):
            self.spark.catalog.refreshTable(f"{self.store.schema(self.layer)}.{log}")
        else:
            self.store.point(self.layer, log, f"{self.root}/log")

    # -- changing ---------------------------------------------------------------
    def _bucket(self, columns: list[str], buckets: int) -> Column:
        """A row's bucket. Rows with a NULL key match nothing and may lie in any, so they are spread over all."""
        no_key = F.lit(False)
        for key in self.keys:
            no_key = no_key | F.col(key).isNull()
        return F.pmod(F.when(no_key, F.xxhash64(*columns)).otherwise(F.xxhash64(*self.keys)), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, columns: list[str], buckets: int) -> dict[int, str]:
        """Write rows to a fresh folder; returns each bucket's part of it."""
        folder = f"data/{uuid.uuid4().hex[:16]}"
        # Rebalancing puts a bucket's rows together, and splits them again where they are many.
        placed = rows.withColumn("_bucket", self._bucket(columns, buckets)).hint("rebalance", "_bucket")
        placed.write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        found = [name for name in self._names(f"{self.root}/{folder}") if name.startswith("_bucket=")]
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in found}

    def _commit(self, operation: str, step: str | None, counts: tuple, version: Version) -> None:
        row = (version.version, operation, step, version.n_rows, *counts, version.columns, version.buckets, version.folders)
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.current = version
        self.steps |= {step} - {None}
        self._publish()

    def overwrite(self, rows: DataFrame, step: str | None = None) -> DataFrame:
        """Replace all rows; returns the table."""
        n_rows = rows.count()
        buckets = min(max(n_rows // ROWS_PER_BUCKET, LEAST_BUCKETS), MOST_BUCKETS)
        folders = {bucket: [folder] for bucket, folder in self._write(rows, rows.columns, buckets).items()}
        columns = ", ".join(f"{sql_ident(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
        number = self.current.version + 1 if self.current else 0
        self._commit("overwrite", step, (None,) * 4, Version(number, n_rows, columns, buckets, folders))
        return self.read()

    def merge(
        self, source: DataFrame, update_matched: bool = True, apply_if=None, source_keys_unique: bool = False,
        backfill: bool = False, step: str | None = None,
    ) -> ops.MergeResult:
        """Merge ``source`` into the table; see ``strata.operators.merge.merge_into`` for the options.

        An upsert writes the buckets of the source's keys again. An
        insert-only merge writes only the rows that it adds. ``step`` names
        what is applied, and ``steps`` holds the names of all that was.
        """
        columns = self.read(set()).columns
        source = ops.align_source(source, columns)
        has_key = F.lit(True)
        for key in self.keys:
            has_key = has_key & F.col(key).isNotNull()
        # At most one number per bucket.
        touched = {row[0] for row in source.where(has_key).select(self._bucket(columns, self.current.buckets)).distinct().collect()}
        target = self.read(touched)
        if update_matched:
            if not source_keys_unique:
                ops.check_cardinality(target, source, self.keys)
            rewritten = touched
            plan = ops.backfill_plan(target, source, self.keys) if backfill else ops.upsert_plan(target, source, self.keys, apply_if=apply_if)
        else:
            rewritten = {b for b in touched if len(self.current.folders.get(b, [])) >= MAX_FOLDERS}
            plan = ops.unmatched_source_rows(target, source, self.keys).withColumn(ops.OUTCOME, F.lit(ops.INSERTED))
            if rewritten:
                plan = plan.unionByName(self.read(rewritten).withColumn(ops.OUTCOME, F.lit(ops.KEPT)))

        observed, counts = ops.count_outcomes(plan, self.table)
        written = self._write(observed.drop(ops.OUTCOME), columns, self.current.buckets)
        folders = {b: list(held) for b, held in self.current.folders.items() if b not in rewritten}
        for bucket, folder in written.items():
            folders.setdefault(bucket, []).append(folder)
        # Spark drops the counts from the plan of a write that turns out to have no rows.
        result = counts(self.root) if written else ops.MergeResult(self.root, 0, 0)
        version = Version(self.current.version + 1, self.current.n_rows + result.num_inserted_rows, self.current.columns, self.current.buckets, folders)
        numbers = tuple(result.metrics().values())
        self._commit("upsert" if update_matched else "insert_only", step, numbers, version)
        return result
