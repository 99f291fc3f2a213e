"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document is the set of its distinct shingles of five words. Documents with
equal sets form a class, and only classes are compared. MinHash samples of a
class are cut into bands; classes that share a band are candidates. The same
samples are folded into a parity bitmap (an odd sketch): the population count
of two sketches' XOR estimates a high similarity well, which spares most false
candidates the exact comparison of the full sets that confirms a link.

Candidates are not expanded into all pairs. Members with too many shingles that
no other candidate has cannot be linked at all and drop out. Then each class is
compared with two hubs of each of its bands: the member that shares bands with
most others, and the one with the smallest part of shingles of its own. Last, in
bands that still hold several components, members outside the largest component
are compared with the other members of the band, so that no pair of classes that
share a band and lie in different components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.llm.storage import materialise, read_table
from strata.llm.words import Words, mix, text_chunks

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5
# The bands use the first of these samples, the odd sketch all of them.
SAMPLES = 480
SKETCH_WORDS = 16  # 64-bit words of an odd sketch
# Similarity in percent from which documents are linked, unless a caller asks for another.
LINKED_PERCENT = 80
# A candidate goes on to the exact comparison if its estimated similarity is above
# the linked one less so many standard deviations of the share of equal samples.
# The sketch adds little to that deviation, so this is four of the whole estimate.
DEVIATIONS = 4.9

_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, 1001 + SAMPLES))
_MEMBER = "class", "sketch", "common"
_WORD_FACTORS = mix(np.arange(2001, 2001 + SHINGLE_WORDS)) | np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a chunk.

    A text with fewer words than a shingle has its whole sequence as one; a
    text without words has none.
    """
    hashes = words.hashes()
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        shingles += hashes[k : k + n] * factor
    shingles = mix(shingles)
    for a, b in zip(words.first_word[:-1].tolist(), words.first_word[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix((hashes[a:b] * _WORD_FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield shingles[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a non-empty set."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        part = (shingles[at : at + 256, None] ^ _OFFSETS) * _MULTIPLIERS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: every sample flips one bit, so samples in common cancel out."""
    bits = (mix(samples + _OFFSETS) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    row = np.arange(len(samples))[:, None] * 64 * SKETCH_WORDS
    parity = np.bincount((bits + row).ravel(), minlength=len(samples) * 64 * SKETCH_WORDS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_WORDS)


def most_different_bits(similarity: float) -> int:
    """Expected number of differing sketch bits at a similarity."""
    bits = 64 * SKETCH_WORDS
    return int(np.ceil(bits / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / bits))))


def least_estimate(percent: int) -> float:
    """Lowest estimated similarity at which sets may still be similar by ``percent``."""
    similarity = percent / 100
    return similarity - DEVIATIONS * (similarity * (1 - similarity) / SAMPLES) ** 0.5


def _class_key(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes()


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in text_chunks(batch.column("text")):
            sets = list(shingle_sets(words))
            samples = np.zeros((len(sets), SAMPLES), np.uint64)
            for i, shingles in enumerate(sets):
                if len(shingles):
                    samples[i] = min_hashes(shingles)
            bands = mix(samples[:, : BANDS * ROWS].reshape(len(sets), BANDS, ROWS) * _WORD_FACTORS[:ROWS]).sum(axis=2)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_class_key(s) if len(s) else None for s in sets], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(pa.array(odd_sketch(samples).ravel()), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "class", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in text_chunks(batch.column("text")):
            sets = [s for s in shingle_sets(words) if len(s)]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_class_key(s) for s in sets], pa.binary()),
                        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["class", "shingles"],
                )


def _linkable(common, one, other, percent: int):
    """Sets of sizes ``one`` and ``other`` with ``common`` shingles in common are similar enough."""
    return 100 * common >= percent * (one + other - common)


def _near(a: str, b: str, percent: int):
    """Two different members have sizes, shared shingles and sketches that allow for a link."""
    one, other = F.col(a), F.col(b)
    sizes = one["sketch"]["n_shingles"], other["sketch"]["n_shingles"]
    different = sum(F.bit_count(one["sketch"]["bits"][i].bitwiseXOR(other["sketch"]["bits"][i])) for i in range(SKETCH_WORDS))
    return (
        (one["class"] != other["class"])
        & _linkable(F.least(one["common"], other["common"]), *sizes, percent)
        & (different <= most_different_bits(least_estimate(percent)))
    )


def _shingles(wanted: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Full shingle sets of the wanted classes: ``(class, shingles)``."""
    examples = classes.join(wanted.select("class").distinct(), "class", "left_semi").select(F.col("example").alias("doc_id"))
    texts = documents.join(examples, "doc_id", "left_semi")
    return materialise(texts.mapInArrow(_sets, "class binary, shingles array<bigint>"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes ``(a, b)`` whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets.withColumnRenamed("class", "a"), "a")
        .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("others")), "b")
        .where(_linkable(common, F.size("shingles"), F.size("others"), percent))
        .select("a", "b")
    )


def _found_once(sets: DataFrame) -> DataFrame:
    """How many shingles of each class no other one of the sets has: ``(class, once)``.

    Classes without such a shingle have no row.
    """
    owners = sets.select("class", F.explode("shingles").alias("shingle")).groupBy("shingle")
    owners = owners.agg(F.count(F.lit(1)).alias("owners"), F.min("class").alias("class")).where("owners = 1")
    return owners.groupBy("class").agg(F.count(F.lit(1)).alias("once"))


def link_classes(documents: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Every class with the smallest class reachable over links, itself included: ``(class, root)``."""
    members = classes.select("class", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialise(members.join(sizes, "band"), "bands")
    shared = members.groupBy("class").agg(F.sum("size").alias("shared"))
    sets = _shingles(shared, documents, classes)
    size = F.col("sketch.n_shingles")
    about = materialise(
        shared.join(classes.select("class", F.struct("n_shingles", F.col("sketch").alias("bits")).alias("sketch")), "class")
        .join(_found_once(sets), "class", "left")
        .select("class", "shared", "sketch", (size - F.coalesce("once", F.lit(0))).alias("common")),
        "members",
    )

    # Members whose own shingles rule out a link with any member of the band's sizes drop out.
    members = members.select("band", "class").join(about, "class")
    smallest = members.groupBy("band").agg(F.min(size).alias("smallest"))
    partner = F.greatest("smallest", F.ceil(size * percent / 100))
    members = members.join(smallest, "band").where(_linkable(F.col("common"), size, partner, percent)).drop("smallest")
    members = materialise(members, "linkable")

    # Two hubs a band: the member that shares most bands, and the one with the fewest shingles of its own.
    hubs = members.groupBy("band").agg(
        F.max(F.struct("shared", "class", "sketch", "common")).alias("known"),
        F.max(F.struct((F.col("common") / size).alias("part"), "shared", "class", "sketch", "common")).alias("typical"),
    )
    hubs = hubs.select("band", F.explode(F.array(*(F.struct(*(F.col(k)[c].alias(c) for c in _MEMBER)) for k in ("known", "typical")))).alias("b"))
    pairs = members.select("band", F.struct(*_MEMBER).alias("a")).join(hubs, "band").where(_near("a", "b", percent))
    pairs = materialise(pairs.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct(), "candidates")
    links = materialise(_confirmed(pairs, sets, percent), "confirmed")
    roots = classes.select("class").join(connected_components(links), F.col("class") == F.col("node"), "left")
    roots = materialise(roots.select("class", F.coalesce("root", "class").alias("root")), "roots")

    # Bands that still hold several components.
    placed = members.join(roots, "class")
    parts = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("band").agg(F.max(F.struct("size", "root")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    placed = placed.join(largest.where("parts > 1").select("band", F.col("largest.root").alias("main")), "band")
    placed = materialise(placed.select("band", "main", "root", F.struct(*_MEMBER).alias("member")), "contested")
    # Similar classes share many bands, and are compared in the first of them only.
    contested = placed.groupBy(F.col("member.class").alias("class")).agg(F.collect_set("band").alias("bands"))
    placed = placed.join(contested, F.col("member.class") == F.col("class"))
    outside = placed.where("root != main").select("band", F.col("member").alias("a"), F.col("root").alias("root_a"), F.col("bands").alias("bands_a"))
    others = placed.select("band", F.col("member").alias("b"), F.col("root").alias("root_b"), "main", F.col("bands").alias("bands_b"))
    left = (
        outside.join(others, "band")
        .where((F.col("root_a") != F.col("root_b")) & ((F.col("root_b") == F.col("main")) | (F.col("a.class") < F.col("b.class"))))
        .where(_near("a", "b", percent) & (F.col("band") == F.array_min(F.array_intersect("bands_a", "bands_b"))))
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti")
    )
    # The links found here join whole components, so only their roots are linked again.
    joined = (
        _confirmed(materialise(left, "candidates"), sets, percent)
        .join(roots.select(F.col("class").alias("a"), F.col("root").alias("root_a")), "a")
        .join(roots.select(F.col("class").alias("b"), F.col("root").alias("root_b")), "b")
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )
    merged = connected_components(joined).withColumnRenamed("root", "merged")
    return roots.join(merged, F.col("root") == F.col("node"), "left").select("class", F.coalesce("merged", "root").alias("root"))


def find_near_duplicates(documents: DataFrame, percent: int = LINKED_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets are similar by ``percent`` or more.
    ``component_id`` is the smallest id reachable over links, the document's
    own included, and only that document is kept. Null, empty and blank texts
    have no shingles and are linked with nothing. Equal rows share a component.
    """
    documents = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    features = materialise(
        documents.mapInArrow(
            _features, f"doc_id {id_type}, n_shingles bigint, class binary, bands array<bigint>, sketch array<bigint>"
        ),
        "minhashes",
    )
    classes = materialise(
        features.where("class is not null")
        .groupBy("class")
        .agg(
            F.min("doc_id").alias("example"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    placed = materialise(classes.select("class", "example").join(link_classes(documents, classes, percent), "class"), "placed")
    smallest = placed.groupBy("root").agg(F.min("example").alias("component"))
    found = features.select("doc_id", "n_shingles", "class").join(
        placed.join(smallest, "root").select("class", "component"), "class", "left"
    )
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = LINKED_PERCENT) -> DataFrame:
    """``documents`` without those that another document of their component stands for."""
    dropped = find_near_duplicates(documents, percent).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and component of every document, linked from a similarity of 85 percent."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"), 85)
