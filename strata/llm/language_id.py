"""Language of texts by labelling each word with a linear-chain conditional random field.

A word speaks for a language by its character trigrams, its first and last
letters and itself (a hashed lexicon); learned transitions tie neighbouring
words together, so that a text may switch between languages. Forward-backward
gives every word's probabilities, and the language of the most words is the
text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import read_table
from strata.llm.words import IS_WORD, LOWER, Words, text_chunks

UNKNOWN = "und"
# Most labelled documents of each language that the model is fitted on, all with
# their whole texts. No more are taken once these have so many characters together.
# The sample grows with the languages, not with the corpus.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 4_000_000
SLOTS = 1 << 16
# Training sequences switch language after so many words at most, and have so many words.
RUN_WORDS, SEQUENCE_WORDS = 20, 160
EPOCHS = 4
BLOCK = 64


@dataclass
class WordFeatures:
    """Feature slots of words: four tables of ``SLOTS`` weights, one after another."""

    trigrams: np.ndarray  # per byte of the words, in order
    first: np.ndarray  # first trigram of each word, and their number
    whole: np.ndarray  # per word: itself, its beginning, its end

    @classmethod
    def of(cls, words: Words) -> WordFeatures:
        data = LOWER[words.data].astype(np.uint32)
        left, right = np.roll(data, 1), np.roll(data, -1)
        left[words.starts], right[words.ends - 1] = 32, 32
        codes = left * np.uint32(0x9E3779B1) + data * np.uint32(0x85EBCA77) + right * np.uint32(0xC2B2AE3D)
        codes = ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        affix = np.minimum(words.ends - words.starts, 4)
        spans = [(words.starts, words.ends), (words.starts, words.starts + affix), (words.ends - affix, words.ends)]
        whole = [(words.span_hash(a, b) >> np.uint64(48)).astype(np.int64) + (k + 1) * SLOTS for k, (a, b) in enumerate(spans)]
        return cls(codes[IS_WORD[words.data]].astype(np.int64), np.append(0, np.cumsum(words.ends - words.starts)), np.stack(whole, 1))

    def take(self, order: np.ndarray) -> WordFeatures:
        """The features of some words, in the given order."""
        lengths = np.diff(self.first)[order]
        first = np.append(0, np.cumsum(lengths))
        at = np.arange(first[-1]) + np.repeat(self.first[order] - first[:-1], lengths)
        return WordFeatures(self.trigrams[at], first, self.whole[order])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, per language."""
        return np.add.reduceat(weights[self.trigrams], self.first[:-1]) + weights[self.whole].sum(axis=1)


def _exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _sweep(start, end, emissions, transitions, valid):
    """Forward-backward over equally long rows; probabilities per word."""
    forward = np.empty_like(emissions)
    state = start
    for t in range(emissions.shape[1]):
        forward[:, t] = state = _scaled(state @ transitions * emissions[:, t])
    state = end
    for t in range(emissions.shape[1] - 1, -1, -1):
        forward[:, t] = _scaled(forward[:, t] * state)
        state = np.where(valid[:, t, None], _scaled((emissions[:, t] * state) @ transitions.T), state)
    return forward


def expected_switches(start: np.ndarray, end: np.ndarray, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one, over equally long rows."""
    forward, state = np.empty_like(emissions), start
    for t in range(emissions.shape[1]):
        forward[:, t] = state = _scaled(state @ transitions * emissions[:, t])
    expected, state = np.zeros_like(transitions), end
    for t in range(emissions.shape[1] - 1, 0, -1):
        state = emissions[:, t] * state
        pairs = forward[:, t - 1, :, None] * transitions * state[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = _scaled(state @ transitions.T)
    return expected


def word_probabilities(emissions: np.ndarray, first_word: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over the words of many texts at once.

    Texts are cut into blocks of words. The product of a block's transitions
    carries the state from block to block, and all blocks are then swept
    together; the result is that of a sweep over each whole text.
    """
    languages = emissions.shape[1]
    lengths = np.diff(first_word)
    blocks = -(-lengths // BLOCK)
    first_block = np.append(0, np.cumsum(blocks))
    within = np.arange(len(emissions)) - np.repeat(first_word[:-1], lengths)
    place = np.repeat(first_block[:-1] * BLOCK, lengths) + within
    padded = np.ones((first_block[-1] * BLOCK, languages))
    padded[place] = emissions
    valid = np.zeros(len(padded), bool)
    valid[place] = True
    padded, valid = padded.reshape(-1, BLOCK, languages), valid.reshape(-1, BLOCK)
    start = np.full((len(padded), languages), 1 / languages)
    end = start.copy()
    if (blocks > 1).any():
        carry = np.broadcast_to(np.eye(languages), (len(padded), languages, languages))
        for t in range(BLOCK):
            step = carry @ transitions * padded[:, t, None, :]
            carry = np.where(valid[:, t, None, None], step / step.max(axis=(1, 2), keepdims=True), carry)
        longest_first = np.argsort(-blocks)
        counts = -np.sort(-blocks)
        for j in range(1, int(counts[0])):
            texts = longest_first[: np.searchsorted(-counts, -j, "left")]
            at = first_block[texts] + j
            start[at] = _scaled((start[at - 1, None] @ carry[at - 1])[:, 0])
            at = first_block[texts + 1] - 1 - j
            end[at] = _scaled((carry[at + 1] @ end[at + 1, :, None])[:, :, 0])
    return _sweep(start, end, padded, transitions, valid).reshape(-1, languages)[place]


@dataclass
class LanguageModel:
    """Feature weights and transition scores between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS) -> LanguageModel:
        """Learn from texts of one language each; ``labels`` has a language's number per text.

        Runs of words of all texts are shuffled into sequences that switch
        language, so that the transitions are learned too.
        """
        n, features = len(languages), WordFeatures.of(words)
        weights, transitions = np.zeros((4 * SLOTS, n), np.float32), np.zeros((n, n))
        steps, transition_steps = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
        truth = np.asarray(labels)[words.text_of_word()]
        random = np.random.default_rng(7)
        runs = np.array_split(np.arange(len(truth)), max(1, len(truth) // RUN_WORDS))
        width = min(SEQUENCE_WORDS, len(truth))
        for _ in range(epochs if n > 1 and width else 0):
            order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
            order = order[: len(order) // width * width].reshape(-1, width)
            for batch in np.array_split(order, -(-len(order) // 256)):
                part, correct = features.take(batch.ravel()), np.eye(n)[truth[batch]]
                emissions = _exp(part.scores(weights)).reshape(*batch.shape, n)
                table = _exp(transitions)
                start = np.full((len(batch), n), 1 / n)
                found = _sweep(start, start, emissions, table, np.ones(batch.shape, bool))
                error = (correct - found).reshape(-1, n)
                seen = np.einsum("bti,btj->ij", correct[:, :-1], correct[:, 1:])
                expected = expected_switches(start, start, emissions, table)
                per_byte = np.repeat(error, np.diff(part.first), axis=0)
                slots = np.concatenate([part.trigrams, part.whole.ravel()])
                errors = np.concatenate([per_byte, np.repeat(error, part.whole.shape[1], axis=0)])
                gradient = np.stack([np.bincount(slots, errors[:, k], 4 * SLOTS) for k in range(n)], 1)
                steps += gradient**2
                weights += (0.3 * gradient / np.sqrt(steps)).astype(np.float32)
                transition_steps += (seen - expected) ** 2
                transitions += 0.3 * (seen - expected) / np.sqrt(transition_steps)
        return cls(languages, weights, transitions)

    def predict(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Number of each text's language and the share of its words; -1 without words."""
        n = len(words.first_word) - 1
        if not len(words.starts) or not self.languages:
            return np.full(n, -1), np.zeros(n)
        emissions = _exp(WordFeatures.of(words).scores(self.weights)).astype(float) + 1e-12
        found = word_probabilities(emissions, words.first_word, np.exp(self.transitions - self.transitions.max()))
        text = words.text_of_word()
        shares = np.stack([np.bincount(text, column, n) for column in found.T], 1)
        total = np.diff(words.first_word)
        return np.where(total > 0, shares.argmax(axis=1), -1), np.clip(shares.max(axis=1) / np.maximum(total, 1), 0, 1)


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each ``lang``, chosen by a hash of their id."""
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    # Four times as many as wanted are drawn first, so that no language is sorted as a whole.
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 40)) / (1 << 40) * F.col("size") < 4 * per_language
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", F.length("text").alias("chars")).join(F.broadcast(sizes), "lang").where(drawn)
    chosen = chosen.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= per_language)
    before = F.sum("chars").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    chosen = chosen.withColumn("before", before).where(F.col("before") < SAMPLE_CHARS).select("doc_id", "lang")
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").orderBy(F.xxhash64("doc_id", "text")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    labels = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()], np.int64)
    if not len(labels):
        return LanguageModel([], np.zeros((4 * SLOTS, 0), np.float32), np.zeros((0, 0)))
    _, _, words = next(text_chunks(rows["text"], chunk_bytes=1 << 40))
    return LanguageModel.fit(words, labels, languages)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    Texts that are null or have no letter are ``und``, with score 0.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, words in text_chunks(batch.column("text")):
                language, score = model.predict(words)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("lettered"), pa.array(names[language], pa.string()), pa.array(score)],
                    names=["doc_id", "lettered", "lang_pred", "score"],
                )

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    found = rows.mapInArrow(run, f"doc_id {id_type}, lettered boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = predict(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
