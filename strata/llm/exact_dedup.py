"""Exact deduplication of texts with keyed streaming state.

Texts are equal when they are identical without white space. A stream of
fingerprints updates one state row per digest: the copy to keep (its id and
where its content lies) and the number of copies. The state is kept on disk by
RocksDB and never expires, so later documents are compared with all earlier
ones, and a stopped stream goes on from its checkpoint. Equal digests are only
a hint: the whole texts of all copies are compared with the kept one, and texts
that merely share a digest are grouped again by their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import materialise, new_folder, read_table

# State on disk, without space reserved ahead in each of the many partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Copies of one text that are compared in one task at most, on average.
COPIES_PER_TASK = 128
# At most this many digests can each make up that share of all documents; their rows are dealt to many tasks.
FREQUENT = 4096
# Bits of the filter for repeated digests: 16 MB, whatever the input.
FILTER_BITS = 27


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def sha256(text: Column) -> Column:
    """Hexadecimal SHA-256 digest of a string's UTF-8 bytes."""
    return F.sha2(text, 256)


def _repeated_digests(groups: DataFrame) -> DataFrame:
    """Bitmap of the digests that occur more than once, in rows of 4 KB.

    At most ``2 ** FILTER_BITS`` bits in all. It can only err by reporting a
    digest that doesn't repeat.
    """
    slot = _slot(F.col("digest"))
    return (
        groups.where("group_size > 1")
        .groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    )


def _slot(digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(1 << FILTER_BITS))


def with_repeats_marked(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``documents`` (with ``digest``) and ``_repeats``: false only if the digest occurs once."""
    position = F.bitmap_bit_position(_slot(F.col("digest")))
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.shiftright(byte, 0).bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) > 0
    return (
        documents.withColumn("_bucket", F.bitmap_bucket_number(_slot(F.col("digest"))))
        .join(F.broadcast(_repeated_digests(groups)), "_bucket", "left")
        .withColumn("_repeats", F.coalesce(bit, F.lit(False)))
        .drop("_bucket", "_bits")
    )


def group_stream(fingerprints: DataFrame, path: str, folder: str) -> DataFrame:
    """Run the stream over the fingerprint files at ``path`` that it hasn't seen; one row per digest.

    ``folder`` holds the stream's state and what each micro-batch changed; a
    later call with the same folder goes on from there. Columns: ``digest``,
    ``group_size``, ``best`` (of the copy to keep).
    """
    spark = fingerprints.sparkSession
    changed = f"{folder}/changed"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changed}/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            spark.readStream.schema(fingerprints.schema)
            .parquet(path)
            .groupBy("digest")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min("best").alias("best"))
            .writeStream.outputMode("update")
            .foreachBatch(keep)
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
    schema = f"digest string, group_size bigint, best {fingerprints.schema['best'].dataType.simpleString()}"
    # A group only grows and its best copy only improves, so the last change has the extremes.
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(changed)
        .groupBy("digest")
        .agg(F.max("group_size").alias("group_size"), F.min("best").alias("best"))
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows of ``digest`` and ``doc_id`` with their digest's group, frequent digests in many parts."""
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    size = F.col("group_size")
    frequent = groups.where((size > COPIES_PER_TASK) & (size * FREQUENT >= total)).select(
        "digest", F.least(F.ceil(size / COPIES_PER_TASK), F.lit(FREQUENT)).alias("_salts")
    )
    salted = lambda df: df.join(F.broadcast(frequent), "digest", "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    every = salted(groups).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))).drop("_salts")
    one = salted(rows).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.col("_salts"))).drop("_salts")
    return one.join(every, ["digest", "_salt"]).drop("_salt")


def _differing(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests under which different texts were found, comparing every copy with the kept one."""
    marked = with_repeats_marked(texts, groups).where("_repeats").drop("_repeats")
    copies = _with_group(marked, groups.where("group_size > 1")).select(
        "doc_id", "digest", "content", F.col("best.doc_id").alias("_keep"), F.ceil(F.col("group_size") / COPIES_PER_TASK).alias("_parts")
    )
    copies = materialise(copies, "copies")
    # Large groups are compared in parts, each with its own copy of the kept text.
    kept = (
        copies.where(F.col("doc_id").eqNullSafe(F.col("_keep")))
        .dropDuplicates(["digest"])
        .select("digest", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("content").alias("_kept"))
    )
    parts = copies.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.col("_parts")))
    return parts.join(kept, ["digest", "_part"]).where("content != _kept").select("digest").distinct()


def find_duplicates(documents: DataFrame, digest=sha256) -> DataFrame:
    """One row per document: which copy of its text stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    Of equal texts, the one with the most characters, white space included,
    stays; then the smallest id, null last. Null texts are empty, and all empty
    texts are equal. Rows that repeat both id and text count each and share
    their flag.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "exact-dedup")
    texts = documents.select("doc_id", "text").select(
        "doc_id", "text", normalised(F.col("text")).alias("content"), F.input_file_name().alias("locator")
    )
    texts = texts.withColumn("digest", digest(F.col("content")))
    best = F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "locator",
    )
    fingerprints = texts.select("doc_id", "digest", best.alias("best"))
    fingerprints.write.parquet(f"{folder}/fingerprints")
    fingerprints = spark.read.schema(fingerprints.schema).parquet(f"{folder}/fingerprints")
    groups = materialise(group_stream(fingerprints, f"{folder}/fingerprints", folder), "groups")
    differing = _differing(texts.select("doc_id", "digest", "content"), groups).cache()
    named = _with_group(fingerprints.select("doc_id", "digest"), groups.withColumnRenamed("best", "_best")).select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size", "digest"
    )
    if not differing.isEmpty():
        clashing = texts.join(differing, "digest", "left_semi").select("doc_id", "digest", "content", best.alias("best"))
        by_content = clashing.groupBy("content").agg(F.count(F.lit(1)).alias("group_size"), F.min("best").alias("_best"))
        named = named.join(differing, "digest", "left_anti").unionByName(
            clashing.join(by_content, "content").select(
                "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size", "digest"
            )
        )
    return named.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each group of equal texts, all columns kept."""
    found = find_duplicates(documents)
    dropped = found.where("not kept").select("doc_id", "digest")
    repeated = found.groupBy("digest").agg(F.max("group_size").alias("group_size"))
    # The documents' own columns may have any names, so they are kept apart.
    named = documents.select("doc_id", sha256(normalised(F.col("text"))).alias("digest"), F.struct("*").alias("_row"))
    marked = with_repeats_marked(named, repeated)
    copies = marked.where("_repeats").join(
        dropped, marked["digest"].eqNullSafe(dropped["digest"]) & marked["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti"
    )
    kept = marked.where("not _repeats").unionByName(copies.dropDuplicates(["digest", "doc_id"]))
    return kept.select("_row.*")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copy that stays, the group's size and the digest, for every document."""
    found = find_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
