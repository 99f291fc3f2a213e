"""Lexical search against scoring every document in plain Python, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_search(documents: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    found = [(doc_id, terms(text)) for doc_id, text in documents if doc_id is not None and terms(text)]
    n, total = len(found), sum(sum(counts.values()) for _, counts in found)
    holders = Counter(term for _, counts in found for term in counts)
    ranked = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in found:
            norm = 50 + 50 * sum(counts.values()) * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms(text)}
            scores.append((-sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t, w in weights.items()), doc_id))
        ranked |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return ranked


@pytest.mark.parametrize("segment, whole", [(50, 1), (4096, 16)])
def test_search_equals_scoring_everything(spark, monkeypatch, segment, whole):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(lexical_search, "WHOLE_INTERVAL", whole)
    chance = random.Random(5)
    word = lambda: f"w{int(chance.paretovariate(0.7)) % 300}"
    documents = [(i, " ".join(word() for _ in range(chance.choice([1, 5, 30, 200])))) for i in range(300)]
    documents += [(1000 + i, "W1, w2;w3 rare") for i in range(60)]  # equal scores, more than fit
    documents += [(2000, None), (2001, ""), (2002, " .,- "), (2003, "Été\U0001f600 w1-w1 W1"), (2004, "w5 " * 30_000), (None, "w1"), (7, "w1 w2")]
    items = [(1, "w1 w2 w3 rare"), (2, "W9 w9 nowhere"), (3, None), (4, "Été\U0001f600"), (5, " ".join(word() for _ in range(40)))]
    frame = spark.createDataFrame([(*row, 1) for row in documents], "doc_id bigint, text string, score int").repartition(3)
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), 10)
    assert {tuple(row) for row in found.collect()} == plain_search(documents, items, 10)


def test_items_that_share_an_id_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "apple"), (2, "pear"), (3, "plum")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "apple"), (1, "pear"), (1, "pear"), (None, "plum")], "item_id bigint, text string")
    assert {(r.item_id, r.doc_id) for r in lexical_search.search(documents, items).collect()} == {(1, 1), (1, 2)}
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
