"""Streams and batch merges that stop partway and restart give the same final tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.batches import apply_batches_in_order, committed_steps, ordered_batch_metrics
from strata.operators.tables import SILVER
from strata.plans import client_merges
from strata.sources import read_feed
from strata.streaming import client_stream, sales_streams
from support import assert_same_rows, data_dir, normalized


def split_feed(spark, feed: str, folder: str, parts: int, order: str) -> list[str]:
    """Write the feed as ``parts`` files in ``folder``, in ``order``; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    rows = read_feed(spark, data_dir("sf0.001"), feed)
    total = rows.count()
    size = total // parts + 1
    out = []
    numbered = rows.withColumn("_n", F.row_number().over(Window.orderBy(*order.split(","))) - 1)
    for i in range(parts):
        part = numbered.where((F.col("_n") >= i * size) & (F.col("_n") < (i + 1) * size)).drop("_n")
        target = f"{folder}/part-{i:03d}.parquet"
        part.coalesce(1).write.parquet(target)
        out.append(target)
    return out


def stage(parts: list[str], upto: int, folder: str) -> None:
    """Make the first ``upto`` part folders visible as files of one feed folder."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                dest = f"{folder}/{i:03d}-{name}"
                if not os.path.exists(dest):
                    os.link(f"{part}/{name}", dest)


def test_bronze_append_and_dedup_streams_resume(spark, store, tmp_path):
    parts = split_feed(spark, "sale_records", str(tmp_path / "parts"), 4, "ingested_at,sale_id")
    feed = str(tmp_path / "feed")
    bronze, dedup = str(tmp_path / "bronze"), str(tmp_path / "dedup")
    ck_b, ck_d = str(tmp_path / "ck_b"), str(tmp_path / "ck_d")
    for upto in (1, 3, 4, 4):
        stage(parts, upto, feed)
        sales_streams.append_stream(spark, feed, bronze, ck_b, max_files_per_trigger=1)
        sales_streams.dedup_stream(spark, feed, dedup, ck_d, max_files_per_trigger=1)
    folder = data_dir("sf0.001")
    assert_same_rows(spark.read.parquet(bronze), sales_streams.SALES_STREAM_BRONZE_SQL, folder)
    assert_same_rows(sales_streams.first_deliveries(spark, dedup), sales_streams.SALES_STREAM_DEDUP_SQL, folder)


def test_hourly_stream_resumes(spark, store, tmp_path):
    parts = split_feed(spark, "sale_records", str(tmp_path / "parts"), 3, "ingested_at,sale_id")
    feed = str(tmp_path / "feed")
    ck = str(tmp_path / "ck")
    for upto in (1, 2, 3):
        stage(parts, upto, feed)
        sales_streams.hourly_city_stream(spark, feed, store, SILVER, "hourly", ck, str(tmp_path / "versions"))
    assert_same_rows(store.read(SILVER, "hourly"), sales_streams.SALES_STREAM_HOURLY_CITY_SQL, data_dir("sf0.001"))


def test_client_stream_any_order_and_restart(spark, store, tmp_path):
    # Parts in reverse change order: later changes arrive first.
    parts = split_feed(spark, "client_updates", str(tmp_path / "parts"), 4, "batch_id,changed_at")
    parts = list(reversed(parts))
    feed, ck, ledger = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "ledger")
    seed = read_feed(spark, data_dir("sf0.001"), "client_master")
    for upto in (2, 4, 4):
        stage(parts, upto, feed)
        client_stream.upsert_stream(spark, feed, store, SILVER, "clients", seed, ck, ledger, max_files_per_trigger=1)
    result = store.read(SILVER, "clients").select(*client_stream.CLIENT_COLUMNS)
    assert_same_rows(result, client_merges.MERGE_LATEST_CHANGE_SQL, data_dir("sf0.001"))
    steps = committed_steps(spark, ledger)
    epochs = [s.value for s in steps if s.kind == "epoch"]
    assert [s.step for s in steps] == list(range(len(steps))) and epochs == sorted(set(epochs))


def test_batches_resume_without_reapplying(spark, store, tmp_path):
    folder = data_dir("sf0.001")
    seed = read_feed(spark, folder, "client_master")
    changes = read_feed(spark, folder, "client_updates")
    ledger = str(tmp_path / "ledger")
    args = dict(key="client_id", batch_col="batch_id", order=["changed_at"], tie_break=["city", "email", "name"], ledger=ledger)
    first = apply_batches_in_order(store, SILVER, "batched", seed, changes.where("batch_id <= 5"), **args)
    assert len(first) == 5
    rest = apply_batches_in_order(store, SILVER, "batched", seed, changes, **args)
    assert len(rest) == 7
    again = apply_batches_in_order(store, SILVER, "batched", seed, changes, **args)
    assert again == []
    batches = [s.value for s in committed_steps(spark, ledger) if s.kind == "batch"]
    assert batches == list(range(1, 13))
    assert_same_rows(store.read(SILVER, "batched").select(*client_stream.CLIENT_COLUMNS), client_merges.MERGE_LATEST_CHANGE_SQL, folder)
    one_run = client_merges.merge_batches_in_order(spark, folder)
    assert normalized(one_run.collect()) == normalized(store.read(SILVER, "batched").select(*client_stream.CLIENT_COLUMNS).collect())


def test_batch_metrics_in_one_pass_equal_applied_counts(spark, store, tmp_path):
    for data_set in ("sf0.001", "odd"):
        folder = data_dir(data_set)
        seed = read_feed(spark, folder, "client_master")
        changes = read_feed(spark, folder, "client_updates")
        results = apply_batches_in_order(
            store, SILVER, f"audit_{data_set.replace('.', '_')}", seed, changes, key="client_id",
            batch_col="batch_id", order=["changed_at"], tie_break=["city", "email", "name"],
            ledger=str(tmp_path / f"ledger-{data_set}"),
        )
        applied = [(b, r.num_affected_rows, r.num_updated_rows, 0, r.num_inserted_rows) for b, r in zip(range(1, 13), results)]
        computed = sorted(tuple(r) for r in ordered_batch_metrics(seed, changes, "client_id", "batch_id").collect())
        assert computed == applied


def forget_last_commit(checkpoint: str) -> None:
    """Drop the checkpoint's record of the last finished micro-batch, as a crash right
    after the sink wrote it but before the commit was recorded would leave it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_micro_batches_are_applied_once(spark, store, tmp_path):
    folder = data_dir("sf0.001")
    parts = split_feed(spark, "sale_records", str(tmp_path / "parts"), 3, "ingested_at,sale_id")
    feed = str(tmp_path / "feed")
    stage(parts, 3, feed)
    bronze, dedup = str(tmp_path / "bronze"), str(tmp_path / "dedup")
    ck_b, ck_d = str(tmp_path / "ck_b"), str(tmp_path / "ck_d")
    sales_streams.append_stream(spark, feed, bronze, ck_b, max_files_per_trigger=1)
    sales_streams.dedup_stream(spark, feed, dedup, ck_d, max_files_per_trigger=1)
    forget_last_commit(ck_b)
    forget_last_commit(ck_d)
    sales_streams.append_stream(spark, feed, bronze, ck_b, max_files_per_trigger=1)
    sales_streams.dedup_stream(spark, feed, dedup, ck_d, max_files_per_trigger=1)
    assert_same_rows(spark.read.parquet(bronze), sales_streams.SALES_STREAM_BRONZE_SQL, folder)
    assert_same_rows(sales_streams.first_deliveries(spark, dedup), sales_streams.SALES_STREAM_DEDUP_SQL, folder)
    store.point("bronze", "streamed", bronze)
    assert_same_rows(store.read("bronze", "streamed"), sales_streams.SALES_STREAM_BRONZE_SQL, folder)

    parts = split_feed(spark, "client_updates", str(tmp_path / "cparts"), 3, "batch_id,changed_at")
    cfeed, ck, ledger = str(tmp_path / "cfeed"), str(tmp_path / "ck"), str(tmp_path / "ledger")
    stage(parts, 3, cfeed)
    seed = read_feed(spark, folder, "client_master")
    client_stream.upsert_stream(spark, cfeed, store, SILVER, "clients", seed, ck, ledger, max_files_per_trigger=1)
    forget_last_commit(ck)
    client_stream.upsert_stream(spark, cfeed, store, SILVER, "clients", seed, ck, ledger, max_files_per_trigger=1)
    result = store.read(SILVER, "clients").select(*client_stream.CLIENT_COLUMNS)
    assert_same_rows(result, client_merges.MERGE_LATEST_CHANGE_SQL, folder)
    assert [s.value for s in committed_steps(spark, ledger) if s.kind == "epoch"] == [0, 1, 2]


def test_current_history_versions_equal_ordered_upserts(spark):
    for data_set in ("sf0.001", "odd"):
        folder = data_dir(data_set)
        history = client_merges.client_change_history(spark, folder)
        current = history.where("is_current").select(*client_stream.CLIENT_COLUMNS)
        applied = client_merges.merge_batches_in_order(spark, folder).where("client_id IS NOT NULL")
        assert normalized(current.collect()) == normalized(applied.collect())
        assert history.groupBy("client_id").agg({"is_current": "count"}).count() == current.count()


def test_stream_starts_on_an_empty_folder(spark, store, tmp_path):
    parts = split_feed(spark, "sale_records", str(tmp_path / "parts"), 2, "ingested_at,sale_id")
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(feed)
    sales_streams.append_stream(spark, feed, out, ck)
    stage(parts, 2, feed)
    sales_streams.append_stream(spark, feed, out, ck)
    assert_same_rows(spark.read.parquet(out), sales_streams.SALES_STREAM_BRONZE_SQL, data_dir("sf0.001"))


def test_client_stream_refuses_a_ledger_of_another_checkpoint(spark, store, tmp_path):
    parts = split_feed(spark, "client_updates", str(tmp_path / "parts"), 2, "batch_id,changed_at")
    feed, ledger = str(tmp_path / "feed"), str(tmp_path / "ledger")
    stage(parts, 2, feed)
    seed = read_feed(spark, data_dir("sf0.001"), "client_master")
    client_stream.upsert_stream(spark, feed, store, SILVER, "c", seed, str(tmp_path / "ck1"), ledger)
    with pytest.raises(ValueError):
        client_stream.upsert_stream(spark, feed, store, SILVER, "c", seed, str(tmp_path / "ck2"), ledger)


CHANGES = "client_id bigint, name string, email string, city string, batch_id bigint, changed_at timestamp"


def batch_row(client: int, city: str, batch: int):
    return (client, "n", None, city, batch, datetime.datetime(2026, 1, batch))


def apply_changes(spark, store, rows, ledger):
    seed = spark.createDataFrame([(1, "n", None, "Ghent"), (2, "n", None, "Porto")], "client_id bigint, name string, email string, city string")
    apply_batches_in_order(
        store, SILVER, "late", seed, spark.createDataFrame(rows, CHANGES), key="client_id", batch_col="batch_id",
        order=["changed_at"], tie_break=["city", "email", "name"], ledger=ledger,
    )
    return {r.client_id: r.city for r in store.read(SILVER, "late").collect()}


def test_a_late_batch_does_not_undo_a_newer_one(spark, store, tmp_path):
    ledger = str(tmp_path / "ledger")
    assert apply_changes(spark, store, [batch_row(1, "Oslo", 5)], ledger) == {1: "Oslo", 2: "Porto"}
    late = [batch_row(1, "Oslo", 5), batch_row(1, "Haifa", 3), batch_row(2, "Accra", 3)]
    assert apply_changes(spark, store, late, ledger) == {1: "Oslo", 2: "Accra"}


@pytest.mark.parametrize("step", ["step-00000000-seed", "step-00000001-batch-5"])
def test_a_write_that_stopped_halfway_is_made_again(spark, store, tmp_path, step):
    """A stopped write leaves a folder with part files and no success marker."""
    ledger = tmp_path / "ledger"
    if "batch" in step:
        apply_changes(spark, store, [], str(ledger))
    (ledger / f"{step}-try0a" / "_temporary").mkdir(parents=True)
    assert apply_changes(spark, store, [batch_row(1, "Oslo", 5)], str(ledger)) == {1: "Oslo", 2: "Porto"}


def test_first_deliveries_do_not_depend_on_file_order(spark, tmp_path):
    parts = list(reversed(split_feed(spark, "sale_records", str(tmp_path / "parts"), 3, "ingested_at,sale_id")))
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 3):
        stage(parts, upto, feed)
        sales_streams.dedup_stream(spark, feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(sales_streams.first_deliveries(spark, out), sales_streams.SALES_STREAM_DEDUP_SQL, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "job",
    [sales_streams.sales_stream_bronze_append, sales_streams.sales_stream_dedup, sales_streams.sales_stream_hourly_city,
     client_stream.client_updates_stream_upsert, client_merges.merge_batches_in_order],
    ids=lambda job: job.__name__,
)
def test_a_second_run_with_nothing_new_returns_the_table(spark, store, job):
    first = normalized(job(spark, data_dir("sf0.001"), store).collect())
    assert first and normalized(job(spark, data_dir("sf0.001"), store).collect()) == first


def test_client_stream_goes_on_after_a_stop_in_its_first_micro_batch(spark, store, tmp_path):
    parts = split_feed(spark, "client_updates", str(tmp_path / "parts"), 2, "batch_id,changed_at")
    feed, ck, ledger = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "ledger")
    seed = read_feed(spark, data_dir("sf0.001"), "client_master")
    stage(parts, 1, feed)
    client_stream.upsert_stream(spark, feed, store, SILVER, "c", seed, ck, ledger)
    forget_last_commit(ck)
    stage(parts, 2, feed)
    client_stream.upsert_stream(spark, feed, store, SILVER, "c", seed, ck, ledger)
    result = store.read(SILVER, "c").select(*client_stream.CLIENT_COLUMNS)
    assert_same_rows(result, client_merges.MERGE_LATEST_CHANGE_SQL, data_dir("sf0.001"))
