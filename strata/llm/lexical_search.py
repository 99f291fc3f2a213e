"""Ranked lexical search: the best documents for each of a set of questions.

The documents' postings are kept in segments of some thousand documents. Over
every posting list lies a sparse table of range maxima: for any interval of
documents it gives the list's highest impact and the document that has it.
Summed over a question's terms, those maxima bound the score of every
document in the interval. The search always opens the interval with the
highest bound, scores the document with the highest impact in it and goes on
with the intervals on both sides, until no bound reaches the k-th best score
found so far. Results are therefore exact.

Scores are a BM25 in integers: they are the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import materialise, read_table
from strata.llm.words import Words, text_chunks

TOP = 50
# Questions searched for in one pass; more are taken in several.
QUESTIONS_PER_PASS = 5000
SEGMENT_DOCUMENTS = 4096
# Intervals of at most so many documents are scored whole.
WHOLE_INTERVAL = 256
OPENED_AT_ONCE = 32

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)

_SEGMENT = (
    "n_documents bigint, n_terms bigint, doc_ids array<bigint>, lengths array<bigint>, terms array<int>, "
    "sizes array<int>, documents array<int>, counts array<int>"
)


def _term_chunks(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Terms of an Arrow column of texts, found as the words of texts with all other signs blanked."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    valid, offsets, data = texts.buffers()
    if data is not None:
        data = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    yield from text_chunks(pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, data], texts.null_count, texts.offset))


@dataclass(frozen=True)
class Questions:
    """The terms of a set of questions."""

    item_ids: list[int]
    hashes: np.ndarray  # of all their terms, sorted
    terms: list[np.ndarray]  # places in ``hashes``, for each question


def read_questions(items: list[tuple[int, str | None]]) -> Questions:
    """Split the questions' texts into terms; each term counts once per question."""
    found: list[np.ndarray] = []
    for first, last, words in _term_chunks(pa.array([text for _, text in items], pa.string())):
        hashes = words.hashes()
        found += [np.unique(hashes[words.first_word[i] : words.first_word[i + 1]]) for i in range(last - first)]
    hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Questions([item for item, _ in items], hashes, [np.searchsorted(hashes, terms) for terms in found])


def build_index(documents: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Postings of the terms in ``hashes``: one row per segment of documents, written to shared storage.

    ``documents`` has ``doc_id`` and ``text``. Documents without a term are left out.
    """

    def segment(parts: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, terms, places, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        # Documents of like length have like impacts, which keeps the bounds of intervals close.
        order = np.lexsort((doc_ids, lengths))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        places = rank[places]
        by_term = np.lexsort((places, terms))
        present, sizes = np.unique(terms, return_counts=True)
        values = [len(order), int(lengths.sum()), doc_ids[order], lengths[order], present, sizes, places[by_term], counts[by_term]]
        kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 4
        names = ["n_documents", "n_terms", "doc_ids", "lengths", "terms", "sizes", "documents", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, last, words in _term_chunks(batch["text"]):
                lengths = np.diff(words.first_word)
                kept = np.flatnonzero(lengths)
                found = words.hashes()
                term = np.searchsorted(hashes, found)
                known = np.flatnonzero(hashes[np.minimum(term, len(hashes) - 1)] == found) if len(hashes) else np.zeros(0, np.int64)
                place = np.repeat(np.arange(len(kept)), lengths[kept])[known]
                pairs, counts = np.unique(place * len(hashes) + term[known], return_counts=True)
                place, term = np.divmod(pairs, max(len(hashes), 1))
                parts.append((ids[first:last][kept], lengths[kept], term, place + held, counts))
                held += len(kept)
                if held >= SEGMENT_DOCUMENTS:
                    yield segment(parts)
                    parts, held = [], 0
        if held:
            yield segment(parts)

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialise(rows.mapInArrow(build, _SEGMENT), "postings")


class _Segment:
    """The postings of one segment with their impacts and range maxima."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int):
        self.doc_ids = row["doc_ids"]
        self.size = len(self.doc_ids)
        self.terms = row["terms"]
        self.documents = row["documents"].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        norm = 50 + (50 * row["lengths"] * n_documents) // n_terms
        tf = row["counts"].astype(np.int64)
        term = np.repeat(np.arange(len(self.terms)), row["sizes"])
        self.impacts = weights[self.terms[term]] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norm[self.documents]))
        self.keys = term * self.size + self.documents  # sorted, as each list is sorted by document
        # Level j holds the maximum over 2**j postings from each on, and the document that has it.
        self.maxima = [self.impacts * self.size + self.documents]
        while 2 << (len(self.maxima) - 1) <= int(row["sizes"].max(initial=0)):
            last, step = self.maxima[-1], 1 << (len(self.maxima) - 1)
            self.maxima.append(np.maximum(last[:-step], last[step:]))

    def postings(self, lists: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every interval and list, the first posting in it and the one after the last."""
        base = lists * self.size
        return np.searchsorted(self.keys, begins[:, None] + base), np.searchsorted(self.keys, ends[:, None] + base)

    def bounds(self, lists: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every interval, no less than the highest score in it, and the document with the highest impact."""
        first, after = self.postings(lists, begins, ends)
        best = np.zeros(first.shape, np.int64)
        level = np.frexp(after - first)[1] - 1  # the longest range of 2**level postings that fits
        for j in np.unique(level[level >= 0]):
            at = level == j
            best[at] = np.maximum(self.maxima[j][first[at]], self.maxima[j][after[at] - (1 << j)])
        return (best // self.size).sum(axis=1), best.max(axis=1, initial=0) % self.size

    def scores(self, lists: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents with a score above 0 in the intervals, and their scores."""
        first, after = (bound.ravel() for bound in self.postings(lists, begins, ends))
        sizes = after - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        # Sums stay far below 2**53, so doubles hold them exactly.
        sums = np.bincount(self.documents[at], self.impacts[at], self.size)
        found = np.flatnonzero(sums)
        return found, sums[found].astype(np.int64)


class _Best:
    """The k highest scores found so far, equal ones by document id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """Scores below this can't get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, doc_ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.doc_ids, doc_ids[good]])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def _search(segment: _Segment, terms: np.ndarray, best: _Best) -> None:
    """Bring the question's best documents up to date with those of a segment."""
    lists = np.searchsorted(segment.terms, terms)
    lists = lists[segment.terms[np.minimum(lists, len(segment.terms) - 1)] == terms] if len(segment.terms) else lists[:0]
    if not len(lists):
        return
    begins, ends = np.array([0]), np.array([segment.size])
    bounds, peaks = segment.bounds(lists, begins, ends)
    while True:
        open_ = np.flatnonzero(bounds >= best.least())
        if not len(open_):
            return
        chosen = open_[np.argsort(-bounds[open_], kind="stable")[:OPENED_AT_ONCE]]
        rest = np.setdiff1d(open_, chosen, assume_unique=True)
        b, e, peak = begins[chosen], ends[chosen], peaks[chosen]
        small = e - b <= WHOLE_INTERVAL
        # Small intervals are scored whole; of the others, the document they are split at.
        found, scores = segment.scores(lists, np.where(small, b, peak), np.where(small, e, peak + 1))
        best.add(scores, segment.doc_ids[found])
        b, e, peak = b[~small], e[~small], peak[~small]
        new_begins, new_ends = np.concatenate([b, peak + 1]), np.concatenate([peak, e])
        filled = new_begins < new_ends
        new_begins, new_ends = new_begins[filled], new_ends[filled]
        new_bounds, new_peaks = segment.bounds(lists, new_begins, new_ends)
        begins, ends = np.concatenate([begins[rest], new_begins]), np.concatenate([ends[rest], new_ends])
        bounds, peaks = np.concatenate([bounds[rest], new_bounds]), np.concatenate([peaks[rest], new_peaks])


def term_weights(index: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term by how few documents hold it, the number of documents, and the number of their terms."""
    n_documents, all_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    n_documents, all_terms = n_documents or 0, all_terms or 0
    holders = np.zeros(n_terms, np.int64)
    sizes = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n"))
    for row in sizes.collect():  # at most one row per term of the questions
        holders[row["terms"]] = row["n"]
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders.tolist()]
    return np.array(weights, np.int64), n_documents, all_terms


def _search_index(index: DataFrame, questions: Questions, k: int) -> DataFrame:
    weights, n_documents, n_terms = term_weights(index, len(questions.hashes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in questions.item_ids]
        for batch in batches:
            for i in range(batch.num_rows):
                lists = ("doc_ids", "lengths", "terms", "sizes", "documents", "counts")
                segment = _Segment({name: batch[name][i].values.to_numpy() for name in lists}, weights, n_documents, n_terms)
                for terms, found in zip(questions.terms, best, strict=True):
                    _search(segment, terms, found)
        item_ids = np.repeat(np.array(questions.item_ids, np.int64), [len(found.scores) for found in best])
        columns = [item_ids, *(np.concatenate([np.zeros(0, np.int64), *(getattr(f, name) for f in best)]) for name in ("doc_ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Only documents with a score above 0 are ranked, equal
    scores by ``doc_id``. Null texts have no terms. Rows without an id are left
    out; repeated documents are ranked as often as they occur, and items that
    share an id are one item with the terms of all. Letter case counts only
    beyond ASCII.

    The questions are sent to every task, ``QUESTIONS_PER_PASS`` at a time.
    """
    spark = documents.sparkSession
    text = F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")
    items = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(text)
    passes = -(-items.count() // QUESTIONS_PER_PASS)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        questions = read_questions([(row["item_id"], row["text"]) for row in chosen])
        found = found.unionByName(_search_index(build_index(documents, questions.hashes), questions, k))
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
