"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is cut into pieces by a split pattern and each piece is encoded by
itself. Merges are not replayed per document: the distinct pieces of a group
of documents form one corpus, an inverted index leads from each mergeable pair
to its positions in that corpus, and the merges are applied in rank order,
touching only the neighbours of a merged pair. Every document then looks its
pieces up. Nothing is shuffled, and memory is bounded by the group of
documents and the remembered stretches.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank files were trained with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text whose pieces are merged together, and stretches of text
# remembered from one group to the next.
GROUP_CHARS = 6_000_000
REMEMBERED = 400_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Merge ranks as arrays: which pairs of token ids join, and into which id.

    Two tokens join when their bytes together are a token; its id is the rank
    of the merge.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 2
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        found = [
            (left * self.size + right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        self.keys, self.ranks = np.append(pairs[:, 0], -1), np.append(pairs[:, 1], self.size)
        # Tokens that can join again at a lower rank than the one that made them.
        left, right, rank = pairs[:, 0] // self.size, pairs[:, 0] % self.size, pairs[:, 1]
        self.sinks = set(left[rank < left]) | set(right[rank < right])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``size`` where the pair doesn't join. Id -1 joins nothing."""
        keys = np.where((left < 0) | (right < 0), -2, left * self.size + right)
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.ranks[at], self.size)


def replay_merges(pieces: list[bytes], merges: MergeTable) -> list[bytes]:
    """Token ids of each piece, as packed 32-bit integers, by applying every merge to all pieces in rank order.

    Positions are the bytes of all pieces laid end to end. Within a piece,
    equal ranks are applied from left to right, and a merge that creates a pair
    of lower rank gives way to it.
    """
    lengths = np.array([len(piece) for piece in pieces])
    ends = np.cumsum(lengths)
    n = int(ends[-1])
    piece_of = np.repeat(np.arange(len(pieces)), lengths)
    token = np.append(merges.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)  # slot n stands for no neighbour
    after[ends - 1], before[ends - lengths] = n, n
    rank_at = merges.rank(token, token[np.minimum(after, n)])
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Index positions under the rank of the pair that starts there."""
        ranks = rank_at[positions]
        positions, ranks = positions[joins := ranks < merges.size], ranks[joins]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
            if rank in index:
                index[rank].append(positions[a:b])
            else:
                index[rank] = [positions[a:b]]
                heappush(queue, rank)

    add(np.arange(n))
    while queue:
        rank = heappop(queue)
        at = index.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[rank_at[at] == rank]  # the others were merged away meanwhile
        if rank in merges.sinks and len(at) > 1:
            first = np.append(True, piece_of[at[1:]] != piece_of[at[:-1]])
            if not first.all():
                index[rank] = [at[~first]]
                heappush(queue, rank)
                at = at[first]
        elif len(at) > 1:
            # Of pairs that share a token, as in a run of one letter, every other one joins.
            k = np.arange(len(at))
            begins = np.append(True, after[at[:-1]] != at[1:])
            at = at[(k - np.maximum.accumulate(np.where(begins, k, 0))) % 2 == 0]
        gone = after[at]
        token[at], token[gone] = rank, -1
        rank_at[gone] = merges.size
        after[at] = right = after[gone]
        before[right] = at
        left = before[at]
        touched = np.concatenate([at, left[left < n]])
        rank_at[touched] = merges.rank(token[touched], token[after[touched]])
        add(touched)
    kept = token[:n] >= 0
    ids = token[:n][kept].astype(np.int32).tobytes()
    cuts = np.append(0, 4 * np.cumsum(kept)[ends - 1]).tolist()
    return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


class TextEncoder:
    """Encodes groups of texts, remembering the stretches it has merged.

    A stretch is what stands between two single spaces; a split at such a
    space never depends on what lies beyond it. Texts with longer white space
    are cut by the split pattern as a whole. Ids are packed 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.ranks, self.merges, self.remembered = ranks, MergeTable(ranks), remembered
        self.split = regex.compile(pattern).findall
        self.has_wide_space = regex.compile(r"\s\s|^\s|\s$").search
        # Ids of " word" under "word", and of "word" without the space under " word".
        self.ids: dict[str, bytes] = {}

    def _learn(self, stretches: set[str]) -> None:
        """Encode stretches and remember their ids."""
        new = [stretch for stretch in stretches if stretch not in self.ids]
        split = [self.split(stretch[1:] if stretch[0] == " " else " " + stretch) for stretch in new]
        ids, merge, data = {}, [], []
        for piece in set(chain.from_iterable(split)):
            if (rank := self.ranks.get(raw := piece.encode())) is not None:
                ids[piece] = rank.to_bytes(4, sys.byteorder)
            else:
                merge.append(piece)
                data.append(raw)
        if merge:
            ids.update(zip(merge, replay_merges(data, self.merges), strict=True))
        for stretch, pieces in zip(new, split, strict=True):
            self.ids[stretch] = b"".join([ids[piece] for piece in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.ids) > self.remembered:
            self.ids.clear()
        cut = []
        for text in texts:
            if self.has_wide_space(text):
                cut.append([" " + piece for piece in self.split(text)])
            elif text:
                stretches = text.split(" ")
                stretches[0] = " " + stretches[0]
                cut.append(stretches)
            else:
                cut.append([])
        self._learn(set().union(*cut))
        return [b"".join(map(self.ids.__getitem__, stretches)) for stretches in cut]


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    """An Arrow column of id lists."""
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    values = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _groups(texts: list[str], chars: int) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode(documents: DataFrame, rank_path: str, output: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of ``text`` as an array column.

    A null or empty text has no tokens. ``output`` replaces a column of that
    name. The rank file is read on the Spark driver and sent to the executors;
    its size is that of the vocabulary.
    """
    kept = documents.drop(output)
    ranks = documents.sparkSession.sparkContext.broadcast(load_ranks(rank_path))
    schema = T.StructType([*kept.schema.fields, T.StructField(output, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        for batch in batches:
            texts, row = [t or "" for t in batch.column("text").to_pylist()], 0
            for group in _groups(texts, GROUP_CHARS):
                ids = _id_lists(encoder.encode(group))
                rows = batch.slice(row, len(group))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], names=[*rows.schema.names, output])
                row += len(group)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the token ids stand for as a binary column.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    kept = encoded.drop(output)
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(rank_path))
    schema = T.StructType([*kept.schema.fields, T.StructField(output, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            column = batch.column(ids)
            decoded = [b"".join(map(token_bytes.__getitem__, x.values.tolist() if x.is_valid else ())) for x in column]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, output]
            )

    return kept.mapInArrow(run, schema)


def default_rank_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    path = rank_path or default_rank_path()
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    ids = encode(documents, path).select("doc_id", "token_ids")
    return decode(ids, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
