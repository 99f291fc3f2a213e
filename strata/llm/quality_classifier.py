"""Quality scores by voting of the nearest labelled documents.

A document is counted as hashed character trigrams and repeated words. The
singular vectors of a sample of labelled documents give a latent space in which
every document is compared, by exact cosine products in blocks, with all
labelled vectors; the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import lowest_hashes
from strata.llm.storage import read_table
from strata.llm.words import Words, text_chunks

# Most labelled documents of each label; with DIMENSIONS they bound what is broadcast.
SAMPLE_PER_LABEL = 3000
DIMENSIONS = 64
NEIGHBOURS = 15
TRIGRAM_SLOTS = 2048
# Repetition says as much about quality as many trigrams together.
REPETITION_WEIGHT = 10
_FEATURES = TRIGRAM_SLOTS + 2


def term_counts(words: Words) -> np.ndarray:
    """Per text: hashed byte trigrams, repeated and other words, as damped counts."""
    n, data = len(words.text_starts) - 1, words.data.astype(np.uint32)
    codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    codes = ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(21)
    text = np.repeat(np.arange(n), np.diff(words.text_starts))
    inside = text[:-2] == text[2:]
    slots = (text[:-2] * TRIGRAM_SLOTS + codes)[inside]
    counts = np.empty((n, _FEATURES), np.float32)
    counts[:, :TRIGRAM_SLOTS] = np.bincount(slots, minlength=n * TRIGRAM_SLOTS).reshape(n, TRIGRAM_SLOTS)
    hashes, text = words.hashes(), words.text_of_word()
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    counts[:, -2] = repeated = np.bincount(text[1:][again], minlength=n)
    counts[:, -1] = np.diff(words.first_word) - repeated
    np.log1p(counts, out=counts)
    counts[:, TRIGRAM_SLOTS:] *= REPETITION_WEIGHT
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    """Term weights, latent axes, and the labelled vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourModel:
        """Latent axes of labelled documents' term counts; one row each."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        rows = _unit(counts * weights)
        _, axes = np.linalg.eigh(rows.T @ rows)
        axes = np.ascontiguousarray(axes[:, -dimensions:], np.float32)
        return cls(weights, axes, _unit(rows @ axes), labels.astype(np.float32))

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighted by cosine.

        Texts without any similarity to them get the labels' mean.
        """
        if len(self.labels) == 0:
            return np.full(len(counts), 0.5)
        scores = np.empty(len(counts))
        nearest = min(neighbours, len(self.labels))
        for at in range(0, len(counts), 256):
            cosines = _unit(_unit(counts[at : at + 256] * self.weights) @ self.axes) @ self.vectors.T
            best = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
            votes = np.maximum(np.take_along_axis(cosines, best, 1), 0).astype(float)
            total = votes.sum(axis=1)
            share = (votes * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-9)
            scores[at : at + 256] = np.where(total > 1e-6, share, self.labels.mean())
        return np.clip(scores, 0, 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in text_chunks(batch.column("text")):
            terms = pa.FixedSizeListArray.from_arrays(pa.array(term_counts(words).ravel()), _FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, end - first), terms.cast(pa.list_(pa.float32()))], names=["label", "terms"]
            )


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> NeighbourModel:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; other labels are ignored.
    """
    chosen = None
    for label in (0, 1):
        rows = labels.where(F.col("label") == label).select("doc_id", F.col("label").cast("int").alias("label"))
        rows = lowest_hashes(rows, per_label, "doc_id")
        chosen = rows if chosen is None else chosen.unionByName(rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    table = rows.mapInArrow(_count_terms, "label int, terms array<float>").toArrow()
    counts = np.array(table["terms"].combine_chunks().flatten(), np.float32).reshape(-1, _FEATURES)
    return NeighbourModel.fit(counts, table["label"].to_numpy())


def score(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null texts count as empty."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in text_chunks(batch.column("text")):
                scores = pa.array(model.score(term_counts(words)), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), scores], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the rest is held out."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score(documents, train(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
