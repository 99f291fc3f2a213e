"""strata: layered batch and streaming pipelines on Apache Spark.

The library copies raw feeds into a bronze layer, conforms them into silver
tables and computes gold KPIs; it filters facts through lookup tables shared
between Python and SQL; and it applies keyed merges (insert-only and upsert)
that report row counts. Everything runs as Spark DataFrame / SQL jobs over
Parquet tables registered in the session catalog.

Subpackages:

* ``sources``   -- declared feed schemas and readers (batch and stream)
* ``functions`` -- column expressions shared by the jobs
* ``operators`` -- DataFrame-to-DataFrame building blocks and the table store
* ``plans``     -- the jobs a user runs, each taking ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming jobs over the same feeds
"""

from strata.errors import (
    MergeCardinalityError,
    MissingColumnError,
    SchemaMismatchError,
)

__all__ = ["MergeCardinalityError", "MissingColumnError", "SchemaMismatchError"]
