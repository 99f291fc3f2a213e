"""The jobs a user runs; each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw feeds as ``<feed>.parquet`` (see
``strata.sources.schemas.FEEDS``). Jobs that write tables do so through a
``TableStore`` rooted at the session's warehouse directory unless one is
passed.
"""
