"""Staged table writes: atomic replacement, schema rules and published views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.errors import SchemaMismatchError
from strata.operators.tables import BRONZE, SILVER


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_write_creates_then_replaces(spark, store):
    store.write(spark.createDataFrame([(1, "a")], "id long, v string"), SILVER, "t")
    first = store.location(SILVER, "t")
    store.write(spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string"), SILVER, "t")
    assert rows(store.read(SILVER, "t")) == [(2, "b"), (3, "c")]
    assert store.location(SILVER, "t") != first


def test_failed_write_keeps_old_table(spark, store):
    store.write(spark.createDataFrame([(1, 1)], "id long, d long"), SILVER, "t")
    bad = spark.range(5).select(F.col("id"), F.assert_true(F.col("id") < 3).cast("long").alias("d"))
    with pytest.raises(Exception):
        store.write(bad, SILVER, "t")
    assert rows(store.read(SILVER, "t")) == [(1, 1)]


def test_overwrite_rejects_other_columns_but_replace_allows(spark, store):
    store.write(spark.createDataFrame([(1, "a")], "id long, v string"), SILVER, "t")
    other = spark.createDataFrame([(1, 2.0)], "id long, w double")
    with pytest.raises(SchemaMismatchError):
        store.write(other, SILVER, "t")
    assert rows(store.read(SILVER, "t")) == [(1, "a")]
    store.write(other, SILVER, "t", replace_schema=True)
    assert store.read(SILVER, "t").columns == ["id", "w"]


def test_table_recomputed_from_itself(spark, store):
    store.write(spark.createDataFrame([(1,), (2,)], "id long"), SILVER, "t")
    store.write(store.read(SILVER, "t").select((F.col("id") * 10).alias("id")), SILVER, "t")
    assert rows(store.read(SILVER, "t")) == [(10,), (20,)]


def test_empty_result_keeps_schema(spark, store):
    store.write(spark.createDataFrame([], "id long, v string"), BRONZE, "empty")
    df = store.read(BRONZE, "empty")
    assert df.columns == ["id", "v"] and df.count() == 0


def test_replace_table_as_and_published_view_follow_rewrites(spark, store):
    spark.createDataFrame([(1, "x")], "id long, v string").createOrReplaceTempView("src_for_ctas")
    store.replace_table_as("SELECT * FROM src_for_ctas", SILVER, "geo")
    view = f"{store.prefix}geo_view"
    store.publish_view(view, SILVER, "geo")
    assert rows(spark.sql(f"SELECT * FROM {view}")) == [(1, "x")]
    store.write(spark.createDataFrame([(2, "y")], "id long, v string"), SILVER, "geo")
    assert rows(spark.table(view)) == [(2, "y")]
    assert rows(spark.sql(f"SELECT * FROM {view}")) == [(2, "y")]


def test_write_split_registers_each_side_with_its_columns(spark, store):
    df = spark.createDataFrame([(1, "a", None), (2, None, "b missing"), (3, "c", None)], "id long, b string, reason string")
    flagged = df.withColumn("bad", F.col("reason").isNotNull())
    sides = {False: (SILVER, "good", ["id", "b"]), True: ("quarantine", "bad", ["id", "b", "reason"])}
    store.write_split(flagged, "bad", sides)
    assert store.read(SILVER, "good").columns == ["id", "b"]
    assert rows(store.read(SILVER, "good")) == [(1, "a"), (3, "c")]
    assert rows(store.read("quarantine", "bad")) == [(2, None, "b missing")]
    only_good = spark.createDataFrame([(4, "d", None)], "id long, b string, reason string").withColumn("bad", F.lit(False))
    store.write_split(only_good, "bad", sides)
    assert rows(store.read(SILVER, "good")) == [(4, "d")]
    assert store.read("quarantine", "bad").count() == 0
    other = only_good.withColumn("b", F.lit(1))
    with pytest.raises(SchemaMismatchError):
        store.write_split(other, "bad", sides)
    assert rows(store.read(SILVER, "good")) == [(4, "d")]


def test_a_later_session_finds_the_newest_finished_version(spark, store):
    for n in (1, 2):
        store.write(spark.createDataFrame([(n,)], "id long"), SILVER, "t")
    stopped = store.new_version_path(SILVER, "t")  # a write that never finished
    spark.createDataFrame([(3,)], "id long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    spark.sql(f"DROP TABLE {store.name(SILVER, 't')}")  # as if the catalog had been in memory only
    assert rows(store.read(SILVER, "t")) == [(2,)]
    assert not store.exists(SILVER, "never_written")
