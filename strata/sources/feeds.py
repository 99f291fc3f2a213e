"""Readers for the raw feeds, in batch and as streams.

Every reader checks the file's schema against the declared one before
returning, so a wrong source fails before any write. Paths are arguments;
``feed_path`` only applies the ``<folder>/<feed>.parquet`` naming convention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.errors import SchemaMismatchError
from strata.sources.schemas import FEEDS, struct_of


def feed_path(folder: str, feed: str) -> str:
    """Path of a feed stored as ``<folder>/<feed>.parquet``."""
    return f"{folder.rstrip('/')}/{feed}.parquet"


def schema_differences(actual: StructType, declared: StructType) -> list[str]:
    """Differences in column names and types, ignoring nullability and order."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name} {dtype.simpleString()}")
        elif have[name] != dtype:
            problems.append(
                f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}"
            )
    for name in have:
        if name not in want:
            problems.append(f"undeclared column {name} {have[name].simpleString()}")
    return problems


def check_schema(df: DataFrame, declared: StructType | str, what: str = "source") -> DataFrame:
    """Return ``df`` with the declared column order, or raise if it differs."""
    declared = struct_of(declared) if isinstance(declared, str) else declared
    problems = schema_differences(df.schema, declared)
    if problems:
        raise SchemaMismatchError(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


# Single files already checked against a declared schema in this application,
# keyed by path, modification time, length and schema.
_checked: set[tuple] = set()


def read_declared(spark: SparkSession, path: str, declared: StructType | str) -> DataFrame:
    """Read Parquet at ``path`` and check it against a declared schema.

    Only the file footers are read to learn the schema; the data is scanned
    lazily by whatever runs on the result, with filters and column pruning
    pushed into the scan. A single file is checked once per application and
    version of the file; a folder, which may gain files, on every read. The
    result is read with the declared schema, so Spark does not infer it again.
    """
    declared = struct_of(declared) if isinstance(declared, str) else declared
    key = _file_version(spark, path, declared)
    if key is None or key not in _checked:
        check_schema(spark.read.parquet(path), declared, what=path)
        if key is not None:
            _checked.add(key)
    return spark.read.schema(declared).parquet(path)


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read feed ``feed`` from ``folder`` against its declared schema."""
    return read_declared(spark, feed_path(folder, feed), FEEDS[feed])


def read_stream_declared(spark: SparkSession, path: str, declared: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open Parquet at ``path`` as a stream with a declared schema.

    A directory is streamed file by file as files appear in it. A single file
    is streamed through its parent directory, restricted to that file's name.
    The files present when the stream starts, if any, are checked against the
    declared schema first.
    """
    declared = struct_of(declared) if isinstance(declared, str) else declared
    if _has_data(spark, path):
        check_schema(spark.read.parquet(path), declared, what=path)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _file_version(spark: SparkSession, path: str, declared: StructType) -> tuple | None:
    """Identity of a single file's current version, or None for a folder or missing path."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isFile():
        return None
    return (
        spark.sparkContext.applicationId,
        status.getPath().toString(),
        status.getModificationTime(),
        status.getLen(),
        declared.json(),
    )


def file_stamp(spark: SparkSession, path: str) -> str:
    """Modification time and length of a single file, which tell a replaced file from the old one.

    Empty for a folder or a missing path: a folder gains files, and they are told apart by name.
    """
    hpath, fs = _file_system(spark, path)
    if not _is_single_file(spark, path):
        return ""
    status = fs.getFileStatus(hpath)
    return f"{status.getModificationTime()}-{status.getLen()}"


def _has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder holding at least one Parquet file."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def _is_single_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
