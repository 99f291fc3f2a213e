"""Merges of the client change batches into the client table.

The client table (``silver.client_master``) is seeded from the client master
feed; change rows carry full new values of a client row, a delivery number
(``batch_id``) and a change time. Every merge starts from the seed, as each
scenario is meant to start clean. The table is kept in key buckets, and
``silver.client_master_log`` keeps the row counts of every merge.

Change ordering, used wherever changes to one client are reduced to the
latest: greatest ``batch_id``, then ``changed_at``, then ``city``, ``email`` and
``name``, NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.errors import MergeCardinalityError
from strata.operators import merge as ops
from strata.operators.batches import apply_batches_in_order, ordered_batch_metrics
from strata.operators.history import change_history
from strata.operators.keyed_table import LOG_COLUMNS, KeyedTable
from strata.operators.quality import key_problems
from strata.operators.ordering import with_positions
from strata.operators.tables import QUARANTINE, SILVER, TableStore
from strata.plans.common import client_master, client_updates, store_for
from strata.session import run_id, source_id

KEY = "client_id"
CLIENT_COLUMNS = ["client_id", "name", "email", "city"]
CHANGE_ORDER = ["batch_id", "changed_at"]
CHANGE_TIE_BREAK = ["city", "email", "name"]

TARGET = "client_master"
SCENARIO_TARGET = "client_master_scenario"
BATCHED_TARGET = "client_master_by_batch"
CLEAN_UPDATES = "client_updates_clean"
QUARANTINED_UPDATES = "client_updates"

# -- SQL statements of what the jobs return -----------------------------------

_BATCH_1 = "SELECT client_id, name, email, city FROM client_updates WHERE batch_id = 1"

MERGE_INSERT_ONLY_SQL = """
SELECT client_id, name, email, city FROM client_master
UNION ALL
SELECT client_id, name, email, city FROM client_updates
WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master)
"""

MERGE_INSERT_ONLY_METRICS_SQL = """
SELECT i AS num_affected_rows, CAST(0 AS BIGINT) AS num_updated_rows,
       CAST(0 AS BIGINT) AS num_deleted_rows, i AS num_inserted_rows
FROM (SELECT count(*) AS i FROM client_updates
      WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master)) n
"""

MERGE_UPSERT_SQL = f"""
WITH s AS ({_BATCH_1})
SELECT t.client_id, t.name, t.email, t.city FROM client_master t
WHERE t.client_id NOT IN (SELECT client_id FROM s WHERE client_id IS NOT NULL)
UNION ALL
SELECT s.client_id, s.name, s.email, s.city FROM s JOIN client_master t ON s.client_id = t.client_id
UNION ALL
SELECT * FROM s WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master)
"""

MERGE_UPSERT_METRICS_SQL = f"""
WITH s AS ({_BATCH_1})
SELECT u + i AS num_affected_rows, u AS num_updated_rows, CAST(0 AS BIGINT) AS num_deleted_rows,
       i AS num_inserted_rows
FROM (SELECT count(*) AS u FROM client_master WHERE client_id IN (SELECT client_id FROM s)) a,
     (SELECT count(*) AS i FROM s
      WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master)) b
"""

MERGE_TABLE_RESET_SQL = "SELECT client_id, name, email, city FROM client_master"

MERGE_CARDINALITY_CHECK_SQL = """
SELECT batch_id, client_id, count(*) AS n_rows FROM client_updates
WHERE client_id IN (SELECT client_id FROM client_master)
GROUP BY batch_id, client_id HAVING count(*) >= 2
"""

MERGE_ROW_OUTCOMES_SQL = f"""
WITH s AS ({_BATCH_1})
SELECT t.client_id, t.name, t.email, t.city, 'kept' AS outcome FROM client_master t
WHERE t.client_id NOT IN (SELECT client_id FROM s WHERE client_id IS NOT NULL)
UNION ALL
SELECT s.client_id, s.name, s.email, s.city,
       CASE WHEN s.name IS NOT DISTINCT FROM t.name AND s.email IS NOT DISTINCT FROM t.email
                 AND s.city IS NOT DISTINCT FROM t.city THEN 'unchanged' ELSE 'updated' END
FROM s JOIN client_master t ON s.client_id = t.client_id
UNION ALL
SELECT client_id, name, email, city, 'inserted' FROM s
WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master)
"""

MERGE_LATEST_CHANGE_SQL = """
WITH latest AS (
  SELECT client_id, name, email, city FROM client_updates WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY batch_id DESC, changed_at DESC,
            city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST) = 1)
SELECT client_id, name, email, city FROM client_master
WHERE client_id NOT IN (SELECT client_id FROM latest)
UNION ALL SELECT * FROM latest
UNION ALL SELECT client_id, name, email, city FROM client_updates WHERE client_id IS NULL
"""

# The log where batch 1 may be upserted; otherwise it ends with version 2.
MERGE_TABLE_HISTORY_SQL = f"""
WITH seed AS (SELECT count(*) AS n FROM client_master),
     inserts AS (SELECT * FROM ({MERGE_INSERT_ONLY_METRICS_SQL}) i), upserts AS (SELECT * FROM ({MERGE_UPSERT_METRICS_SQL}) u)
SELECT CAST(0 AS BIGINT) AS version, 'overwrite' AS operation, n AS n_rows, NULL AS num_affected_rows,
       NULL AS num_updated_rows, NULL AS num_deleted_rows, NULL AS num_inserted_rows FROM seed
UNION ALL SELECT 1, 'insert_only', n + num_inserted_rows, inserts.* FROM seed, inserts
UNION ALL SELECT 2, 'overwrite', n, NULL, NULL, NULL, NULL FROM seed
UNION ALL SELECT 3, 'upsert', n + num_inserted_rows, upserts.* FROM seed, upserts
"""

MERGE_BATCH_METRICS_SQL = """
WITH keyed AS (SELECT DISTINCT batch_id, client_id FROM client_updates WHERE client_id IS NOT NULL),
     firsts AS (SELECT client_id, min(batch_id) AS first_batch FROM keyed GROUP BY client_id),
     held AS (SELECT client_id, count(*) AS n FROM client_master GROUP BY client_id),
     labelled AS (
       SELECT k.batch_id,
              CASE WHEN h.client_id IS NOT NULL THEN h.n WHEN k.batch_id > f.first_batch THEN 1 ELSE 0 END AS upd,
              CASE WHEN h.client_id IS NULL AND k.batch_id = f.first_batch THEN 1 ELSE 0 END AS ins
       FROM keyed k JOIN firsts f ON k.client_id = f.client_id LEFT JOIN held h ON k.client_id = h.client_id),
     per_batch AS (SELECT batch_id, sum(upd) AS u, sum(ins) AS i FROM labelled GROUP BY batch_id),
     null_rows AS (SELECT batch_id, count(*) AS n FROM client_updates WHERE client_id IS NULL GROUP BY batch_id)
SELECT b.batch_id,
       CAST(coalesce(u, 0) + coalesce(i, 0) + coalesce(n, 0) AS BIGINT) AS num_affected_rows,
       CAST(coalesce(u, 0) AS BIGINT) AS num_updated_rows,
       CAST(0 AS BIGINT) AS num_deleted_rows,
       CAST(coalesce(i, 0) + coalesce(n, 0) AS BIGINT) AS num_inserted_rows
FROM (SELECT DISTINCT batch_id FROM client_updates) b
LEFT JOIN per_batch p ON b.batch_id = p.batch_id LEFT JOIN null_rows z ON b.batch_id = z.batch_id
"""

CLIENT_CHANGE_HISTORY_SQL = """
WITH seed AS (
  SELECT client_id, name, email, city, CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS changed_at
  FROM client_master WHERE client_id IS NOT NULL),
     per_batch AS (
  SELECT client_id, name, email, city, batch_id, changed_at FROM client_updates WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, client_id ORDER BY changed_at DESC,
            city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST) = 1),
     versions AS (SELECT * FROM seed UNION ALL SELECT * FROM per_batch),
     marked AS (
  SELECT *, lag(name) OVER w AS pn, lag(email) OVER w AS pe, lag(city) OVER w AS pc, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY client_id ORDER BY batch_id ASC NULLS FIRST, changed_at ASC NULLS FIRST)),
     kept AS (
  SELECT client_id, name, email, city, batch_id, changed_at FROM marked
  WHERE n = 1 OR pn IS DISTINCT FROM name OR pe IS DISTINCT FROM email OR pc IS DISTINCT FROM city)
SELECT client_id, name, email, city, batch_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY client_id ORDER BY batch_id ASC NULLS FIRST, changed_at ASC NULLS FIRST)
"""

CLIENT_UPDATES_VALIDATE_SQL = """
SELECT client_id, name, email, city, batch_id, changed_at,
       CASE WHEN client_id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, client_id) AS n FROM client_updates) x
WHERE client_id IS NULL OR n >= 2
"""


# -- helpers --------------------------------------------------------------------

def seed_target(spark: SparkSession, source_dir: str, store: TableStore) -> KeyedTable:
    """Overwrite the client table with the client master rows (a reset)."""
    table = KeyedTable(store, SILVER, TARGET, [KEY])
    table.overwrite(client_master(spark, source_dir))
    return table


def batch_changes(spark: SparkSession, source_dir: str, batch_id: int) -> DataFrame:
    """Change rows of one delivery, with the client table's columns."""
    return client_updates(spark, source_dir).where(F.col("batch_id") == F.lit(batch_id)).select(*CLIENT_COLUMNS)


MERGED_IN_KEY_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST) AS position, *
FROM ({MERGE_LATEST_CHANGE_SQL}) merged
"""


# -- jobs -----------------------------------------------------------------------

def insert_only_merge(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> ops.MergeResult:
    """Seed the client table, then insert every change row whose client is unknown."""
    table = seed_target(spark, source_dir, store_for(spark, store))
    return table.merge(client_updates(spark, source_dir), update_matched=False)


def merge_insert_only(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The client table after the insert-only merge of all change rows, read back."""
    store = store_for(spark, store)
    insert_only_merge(spark, source_dir, store)
    return store.read(SILVER, TARGET)


def merge_insert_only_metrics(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Affected, updated, deleted and inserted row counts of the insert-only merge."""
    return ops.metrics_frame(spark, insert_only_merge(spark, source_dir, store))


def upsert_batch(spark: SparkSession, source_dir: str, batch_id: int = 1, store: TableStore | None = None) -> ops.MergeResult:
    """Seed the client table, then upsert one change batch into it.

    Fails before writing, leaving the seeded table, when several change rows
    of the batch match one client.
    """
    table = seed_target(spark, source_dir, store_for(spark, store))
    return table.merge(batch_changes(spark, source_dir, batch_id))


def merge_upsert(spark: SparkSession, source_dir: str, batch_id: int = 1, store: TableStore | None = None) -> DataFrame:
    """The client table after upserting change batch ``batch_id``, read back."""
    store = store_for(spark, store)
    upsert_batch(spark, source_dir, batch_id, store)
    return store.read(SILVER, TARGET)


def merge_upsert_metrics(spark: SparkSession, source_dir: str, batch_id: int = 1, store: TableStore | None = None) -> DataFrame:
    """Affected, updated, deleted and inserted row counts of the upsert of one batch."""
    return ops.metrics_frame(spark, upsert_batch(spark, source_dir, batch_id, store))


def merge_table_reset(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Seed, upsert batch 1, then overwrite the client table with the seed rows again.

    If the upsert is refused (batch 1 matches a client twice) the table is
    left as seeded, and the reset still restores the seed rows.
    """
    store = store_for(spark, store)
    try:
        upsert_batch(spark, source_dir, 1, store)
    except MergeCardinalityError:
        pass
    return seed_target(spark, source_dir, store).read()


def merge_table_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The log of one client table that is seeded, merged insert-only, reset and upserted with batch 1.

    Every run starts a new table and log. An upsert that must be refused
    leaves the reset table and no log row.
    """
    store = store_for(spark, store)
    table = KeyedTable(store, SILVER, SCENARIO_TARGET, [KEY], restart=True)
    seed = client_master(spark, source_dir)
    table.overwrite(seed)
    table.merge(client_updates(spark, source_dir), update_matched=False)
    table.overwrite(seed)
    try:
        table.merge(batch_changes(spark, source_dir, 1))
    except MergeCardinalityError:
        pass
    return store.read(SILVER, f"{SCENARIO_TARGET}_log").select(*LOG_COLUMNS)


def merge_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, the client keys that several change rows would upsert at once."""
    return ops.repeated_matching_keys(
        client_master(spark, source_dir), client_updates(spark, source_dir), [KEY], group=["batch_id"]
    )


def merge_row_outcomes(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    """Every row of the upserted client table labelled kept, unchanged, updated or inserted."""
    target = client_master(spark, source_dir)
    source = batch_changes(spark, source_dir, batch_id)
    ops.check_cardinality(target, source, [KEY])
    return ops.upsert_plan(target, source, [KEY])


def merge_latest_change_upsert(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Backfill: reduce all changes to the latest per client, then upsert them at once."""
    store = store_for(spark, store)
    table = seed_target(spark, source_dir, store)
    latest = ops.latest_changes(client_updates(spark, source_dir), KEY, CHANGE_ORDER, CHANGE_TIE_BREAK)
    table.merge(latest.select(*CLIENT_COLUMNS), source_keys_unique=True, backfill=True)
    return store.read(SILVER, TARGET)


def merged_clients_in_key_order(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The client table after the backfill, in ``client_id`` order with NULL keys first, and each row's place."""
    return with_positions(merge_latest_change_upsert(spark, source_dir, store), ["client_id", "name", "email", "city"])


def merge_batches_in_order(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, ledger: str | None = None, restart: bool = False
) -> DataFrame:
    """Upsert every change batch in ascending order, one merge per batch, resumable.

    ``ledger`` is the folder recording applied batches, by default one that
    belongs to the table and the source folder, so that a run after a stop, or
    with new batches, goes on at the first batch not applied. ``restart=True``
    starts over from the client master rows.
    """
    store = store_for(spark, store)
    if ledger is None:
        name = run_id() if restart else source_id(source_dir)
        ledger = f"{store.table_root(SILVER, BATCHED_TARGET)}/_ledger-{name}"
    apply_batches_in_order(
        store,
        SILVER,
        BATCHED_TARGET,
        seed=client_master(spark, source_dir),
        changes=client_updates(spark, source_dir),
        key=KEY,
        batch_col="batch_id",
        order=["changed_at"],
        tie_break=CHANGE_TIE_BREAK,
        ledger=ledger,
    )
    return store.read(SILVER, BATCHED_TARGET).select(*CLIENT_COLUMNS)


def merge_batch_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts each change batch's upsert reports when the batches are applied in order.

    An audit of ``merge_batches_in_order`` per delivery, computed in one
    distributed pass over the change rows and the client master.
    """
    return ordered_batch_metrics(client_master(spark, source_dir), client_updates(spark, source_dir), KEY, "batch_id")


def client_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of the client table: every version of each client with its validity.

    Starts from the client master rows and follows the change batches in
    order, one change per client and batch as the ordered upserts apply
    them; a change that leaves name, email and city as they were adds no
    version. The current versions equal the non-NULL-key rows of
    ``merge_batches_in_order``.
    """
    return change_history(
        client_master(spark, source_dir),
        client_updates(spark, source_dir),
        KEY,
        ["name", "email", "city"],
        "batch_id",
        "changed_at",
        CHANGE_TIE_BREAK,
    )


def validate_client_updates(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the change rows into clean rows and quarantined rows with a reason.

    Quarantined: NULL keys ('null_key') and keys occurring twice or more in
    one batch ('repeated_key'). Both tables come from one write job.
    Returns (clean, quarantined), both read back.
    """
    store = store_for(spark, store)
    changes = client_updates(spark, source_dir)
    labelled = key_problems(changes, KEY, "batch_id")
    store.write_split(
        labelled.withColumn("quarantined", F.col("reason").isNotNull()),
        "quarantined",
        {
            False: (SILVER, CLEAN_UPDATES, changes.columns),
            True: (QUARANTINE, QUARANTINED_UPDATES, changes.columns + ["reason"]),
        },
    )
    return store.read(SILVER, CLEAN_UPDATES), store.read(QUARANTINE, QUARANTINED_UPDATES)


def client_updates_validate(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The quarantined change rows, each with its reason."""
    return validate_client_updates(spark, source_dir, store)[1]
