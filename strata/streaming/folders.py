"""Where a stream keeps its progress and its data, and running it over the files present."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strata.operators.tables import TableStore
from strata.session import checkpoint_root, run_id, source_id
from strata.sources import feed_path
from strata.sources.feeds import file_stamp


def stream_folders(
    spark: SparkSession, store: TableStore, layer: str, table: str, source_dir: str, feed: str, restart: bool = False
) -> tuple[str, str]:
    """Checkpoint and data folder of the stream that feeds a table from a feed.

    They are the same for every run on the same source, so that a run goes on
    where the last one stopped. A feed that is a single file and was replaced
    counts as another source, as does every run with ``restart``.
    """
    path = feed_path(source_dir, feed)
    rid = run_id() if restart else source_id(store.table_root(layer, table), source_dir, file_stamp(spark, path))
    return f"{checkpoint_root(spark)}/strata/{layer}.{table}-{rid}", f"{store.table_root(layer, table)}/stream-{rid}"


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Run the stream until the files present are consumed; raises if it fails."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
