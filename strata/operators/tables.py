"""Layered Parquet tables in the session catalog, replaced by staged writes.

Stock Spark on Parquet has no ``CREATE OR REPLACE TABLE ... AS`` and no
``MERGE``, and an overwrite that fails midway loses the old table. The store
therefore writes every new version of a table to a fresh folder under the
table's root and, only after that write has committed, points the catalog
entry at it (``ALTER TABLE ... SET LOCATION``, or ``CREATE TABLE ... LOCATION``
the first time). Readers either see the old version or the new one, a table
can be recomputed from itself, and a failed write leaves the old table whole.

Older version folders are kept: a DataFrame resolved before the repoint keeps
reading them. Tables are external and unpartitioned; one writer per table is
assumed. A catalog that is only held in memory forgets the tables with its
session; the next session finds them by their newest finished version folder.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.errors import SchemaMismatchError
from strata.session import warehouse_root

_VERSION_FOLDER = re.compile(r"v\d{13}-[0-9a-f]{8}")

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _columns(df_schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df_schema.fields]


class TableStore:
    """Named tables grouped in layers (catalog schemas) under one storage root.

    ``root`` defaults to the session's warehouse directory. ``prefix`` is put
    in front of every layer name, which lets several independent pipelines
    share one session.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.prefix = prefix

    # -- names and layers -------------------------------------------------
    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        """Fully qualified, quoted table name."""
        return f"{sql_ident(self.schema(layer))}.{sql_ident(table)}"

    def table_root(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.schema(layer)}.db/{table}"

    def ensure_layers(self, *layers: str) -> None:
        """Create the layers' schemas if they do not exist yet."""
        for layer in layers:
            location = f"{self.root}/{self.schema(layer)}.db"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {sql_ident(self.schema(layer))} "
                f"LOCATION {sql_string(location)}"
            )

    # -- reading ----------------------------------------------------------
    def _in_catalog(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema(layer)}.{table}")

    def exists(self, layer: str, table: str) -> bool:
        """Whether there is such a table, in the catalog or left by an earlier session."""
        return self._in_catalog(layer, table) or self._find_again(layer, table)

    def _find_again(self, layer: str, table: str) -> bool:
        """Enter a table in the catalog that an earlier session wrote, if its root holds a finished version."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = path(self.table_root(layer, table))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        for name in sorted(filter(_VERSION_FOLDER.fullmatch, names), reverse=True):
            if fs.exists(path(f"{root.toString()}/{name}/_SUCCESS")):
                self.point(layer, table, f"{self.table_root(layer, table)}/{name}")
                return True
        return False

    def read(self, layer: str, table: str) -> DataFrame:
        """Scan the table's current version lazily."""
        self.exists(layer, table)
        return self.spark.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str | None:
        """Folder of the table's current version, or None if there is no table."""
        if not self.exists(layer, table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        return None

    # -- writing ----------------------------------------------------------
    def new_version_path(self, layer: str, table: str) -> str:
        stamp = int(time.time() * 1000)
        return f"{self.table_root(layer, table)}/v{stamp:013d}-{uuid.uuid4().hex[:8]}"

    def write(
        self, df: DataFrame, layer: str, table: str, replace_schema: bool = False, path: str | None = None
    ) -> str:
        """Replace the table's contents with ``df``, creating it if absent.

        With ``replace_schema=False`` (an overwrite) the new rows must have the
        table's columns and types, checked before anything is written. With
        ``replace_schema=True`` (create or replace from a query) the columns
        may change. ``path`` names the new version's folder, which must not
        exist yet; by default a fresh folder under the table's root is used.
        Returns the folder of the new version.
        """
        self.ensure_layers(layer)
        existed = self.exists(layer, table)
        same_schema = True
        if existed:
            old = _columns(self.read(layer, table).schema)
            new = _columns(df.schema)
            same_schema = old == new
            if not same_schema and not replace_schema:
                raise SchemaMismatchError(
                    f"overwrite of {self.schema(layer)}.{table} changes its columns "
                    f"from {old} to {new}"
                )
        path = path or self.new_version_path(layer, table)
        df.write.mode("errorifexists").parquet(path)
        self.point(layer, table, path, recreate=existed and not same_schema)
        return path

    def point(self, layer: str, table: str, path: str, recreate: bool = False, columns: str | None = None) -> None:
        """Make the catalog entry of the table read the version at ``path``.

        ``columns`` (a DDL column list) declares the table's columns when it is
        created; otherwise they are read from the files.
        """
        self.ensure_layers(layer)
        name = self.name(layer, table)
        if recreate:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if self._in_catalog(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
            self.spark.catalog.refreshTable(f"{self.schema(layer)}.{table}")
        else:
            declared = f"({columns}) " if columns else ""
            self.spark.sql(f"CREATE TABLE {name} {declared}USING parquet LOCATION {sql_string(path)}")

    def write_split(self, df: DataFrame, flag: str, sides: dict[bool, tuple[str, str, list[str]]]) -> None:
        """Write ``df`` once and register its two sides as two tables.

        ``flag`` is a boolean column of ``df``; ``sides`` maps each flag value
        to (layer, table, columns). The rows are written in one job,
        partitioned by the flag, and each partition folder becomes the new
        version of its table, declared with only its own columns (Parquet
        reads no others). One scan of the input feeds both tables. Each
        table's columns are checked against its existing schema before
        anything is written.
        """
        by_name = {f.name: f for f in df.schema.fields}
        ddl = {}
        for value, (layer, table, columns) in sides.items():
            wanted = [(c, by_name[c].dataType.simpleString()) for c in columns]
            if self.exists(layer, table):
                old = _columns(self.read(layer, table).schema)
                if old != wanted:
                    raise SchemaMismatchError(
                        f"overwrite of {self.schema(layer)}.{table} changes its columns from {old} to {wanted}"
                    )
            ddl[value] = ", ".join(f"{sql_ident(c)} {t}" for c, t in wanted)
        first_layer, first_table, _ = next(iter(sides.values()))
        # Not a version folder of either table alone.
        path = f"{self.new_version_path(first_layer, first_table)}-by-{flag}"
        df.write.mode("errorifexists").partitionBy(flag).parquet(path)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for value, (layer, table, _) in sides.items():
            part = f"{path}/{flag}={str(value).lower()}"
            hpath = jvm.org.apache.hadoop.fs.Path(part)
            hpath.getFileSystem(conf).mkdirs(hpath)
            self.point(layer, table, part, columns=ddl[value])

    def write_and_read(self, df: DataFrame, layer: str, table: str, replace_schema: bool = False) -> DataFrame:
        """``write`` then scan the table back through its name."""
        self.write(df, layer, table, replace_schema=replace_schema)
        return self.read(layer, table)

    def replace_table_as(self, query: str, layer: str, table: str) -> DataFrame:
        """``CREATE OR REPLACE TABLE <layer>.<table> AS <query>`` with a staged write."""
        return self.write_and_read(self.spark.sql(query), layer, table, replace_schema=True)

    # -- publishing -------------------------------------------------------
    def publish_view(self, view: str, layer: str, table: str) -> DataFrame:
        """Publish the table under a session-wide temporary view name.

        The view is defined in SQL over the table's name, so it follows the
        table when a later write repoints it; Python (``spark.table(view)``) and
        SQL (``SELECT ... FROM view``) read the same current rows.
        """
        self.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {sql_ident(view)} AS SELECT * FROM {self.name(layer, table)}"
        )
        return self.spark.table(sql_ident(view))
