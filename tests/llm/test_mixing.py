"""The mix fills each source's target and prefers longer documents, on rows made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, mixing

DOCUMENTS = "doc_id bigint, text string, source string, weight string, target string, _words int"


def documents(spark):
    """Four sources with texts of many lengths; one holds a text as long as a tenth of it."""
    chosen = random.Random(3)
    rows = []
    for source, n in {"a": 500, "b": 60, "c": 900, None: 200}.items():
        rows += [(len(rows) + i, "w " * int(chosen.paretovariate(1.2) * 20), source, "old", "old", 7) for i in range(n)]
    rows.append((len(rows), "w " * 4000, "c", "old", "old", 7))
    return spark.createDataFrame([*rows, (90_000, None, "a", None, None, None), (90_001, "", "b", None, None, None)], DOCUMENTS)


def test_words_taken_meet_the_targets(spark):
    docs = documents(spark)
    weights = mixing.repeating_weights(docs)
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns
    words = F.sum(F.regexp_count("text", F.lit("w")))
    sizes = docs.groupBy("source").agg(words.alias("source_size")).join(weights.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(words.alias("n")).collect()}
    assert taken == {source: pytest.approx(target, abs=20) for source, target in targets.items()}
    assert {r.weight for r in mixed.where("doc_id < 90000").select("weight").distinct().collect()} == {"old"}


def test_copies_grow_with_length_up_to_the_limit(spark):
    rows = [("a", 1, 100, 900.0), ("a", 4, 100, 900.0), ("a", 9, 200, 900.0), ("full", 2, 10, 30.0), ("none", 1, 0, 0.0)]
    classes = spark.createDataFrame(rows, "source string, _class int, _words bigint, target double")
    found = {(r.source, r._class): r._expected for r in mixing.expected_copies(classes).collect()}
    # The longest are taken 3 times, which leaves 300 words; a copy of class 4 is four times as likely as one of class 1.
    assert found == {("a", 9): 3.0, ("a", 4): pytest.approx(2.4), ("a", 1): pytest.approx(0.6), ("full", 2): 3.0, ("none", 1): 3.0}


def test_frequent_copies_are_found_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES_PER_TASK", 4)
    rows = spark.createDataFrame([(i, "same text" if i < 50 else f"text {i // 2}") for i in range(80)], "doc_id bigint, text string")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_duplicates(rows).collect()}
    assert found == {i: (0, 50) if i < 50 else (i - i % 2, 2) for i in range(80)}
