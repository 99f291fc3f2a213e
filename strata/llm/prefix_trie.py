"""The trie of conversation prefixes: who shares which opening turns, and what sharing saves.

A conversation is a path of turns. Paths are sorted and cut into shards at
splitter paths taken from the data. Every node below no splitter has all its
conversations in one shard, which finishes it alone in one pass over its
sorted rows. The nodes on the splitter paths, the skeleton, may reach over
several shards: each shard gives its part of their sums, and the parts are
added up. So a first turn that most conversations share is counted by all
shards together.

Sums count a skeleton node itself once, in the last shard that it reaches.
The splitter after that shard doesn't start with the node's path, which
every shard can see for itself.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import materialise

DIGEST_BYTES = 16  # of each turn
# Conversations in a shard: few enough to sort quickly, more only where there would be too many shards.
SHARD_CONVERSATIONS = 2000
MAX_SHARDS = 4096
SAMPLES_PER_SHARD = 20
# Ids hashed or handed on at a time, so that no node's ids are ever held whole.
PIECE_IDS = 20000

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_PARTS = (
    "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, shard int, piece int, ids binary"
)
_PARTS_ARROW = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64())]
    + [(name, pa.int64()) for name in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("shard", pa.int32()), ("piece", pa.int32()), ("ids", pa.binary())]
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a digest of each turn) and the turns' ``lengths``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("length")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return ordered.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("at.digest", "")).alias("path"), F.col("at.length").alias("lengths")
    )


def choose_splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Rows of ``paths``, in order, that cut it into shards of about the same size.

    They come from a sample of at most ``MAX_SHARDS * SAMPLES_PER_SHARD``
    rows. The sample decides only how even the shards are.
    """
    n = paths.count()
    shards = min(n // SHARD_CONVERSATIONS + 1, MAX_SHARDS)
    if shards == 1:
        return []
    one_in = max(n // (shards * SAMPLES_PER_SHARD), 1)
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(one_in)) == 0).select("path", "conv_id")
    placed = sample.withColumn("place", F.row_number().over(Window.orderBy("path", "conv_id")))
    step = max(n // one_in // shards, 1)
    return [(bytes(r["path"]), r["conv_id"]) for r in placed.where(F.col("place") % step == 0).orderBy("place").collect()]


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    shorter = min(len(a), len(b))
    if a[:shorter] == b[:shorter]:
        return shorter // DIGEST_BYTES
    low, high = 0, shorter // DIGEST_BYTES  # the first `low` turns agree, the first `high` don't
    while high - low > 1:
        middle = (low + high) // 2
        if a[: middle * DIGEST_BYTES] == b[: middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle
    return low


def _shard_numbers(splitters: list[tuple[bytes, int]]) -> Callable:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            shards = pa.array([bisect_right(splitters, row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], names=["conv_id", "path", "lengths", "shard"])

    return number


class _Node:
    """An open node: the sums over what its shard has seen of its subtree."""

    __slots__ = ("ends", "leaves", "length", "n_children", "n_convs", "pieces", "saved", "smallest", "waiting", "ids")

    def __init__(self, length: int):
        self.length = length
        self.n_convs = self.n_children = self.leaves = self.saved = self.pieces = 0
        self.smallest = None
        self.ids: list[int] = []  # conversations that end here and are not hashed yet
        self.ends = None  # hash of the others
        self.waiting: list[tuple] = []  # finished children, until this node's smallest member is known


class _Shard:
    """Walks the sorted paths of one shard, closing every node behind it."""

    def __init__(self, number: int, splitters: list[tuple[bytes, int]], emit: Callable[[tuple], None]):
        self.number, self.emit = number, emit
        self.before = splitters[number - 1][0] if number else None
        self.after = splitters[number][0] if number < len(splitters) else None
        self.path: bytes | None = None
        self.open = [_Node(0)]
        self.skeleton_depth = self.goes_on_depth = -1

    def _look_at_splitters(self) -> None:
        """How deep the present path runs along the splitters: along either, and along the next one."""
        self.goes_on_depth = -1 if self.after is None else _shared(self.path, self.after)
        along = -1 if self.before is None else _shared(self.path, self.before)
        self.skeleton_depth = max(self.goes_on_depth, along)

    def add(self, path: bytes, conv_id: int, lengths: list[int]) -> None:
        if path != self.path:
            if self.path is not None:
                self.close_below(_shared(self.path, path))
            self.path = path
            self._look_at_splitters()
        for depth in range(len(self.open), len(lengths) + 1):
            self.open.append(_Node(lengths[depth - 1]))
        node = self.open[-1]
        node.n_convs += 1
        node.ids.append(conv_id)
        node.smallest = conv_id if node.smallest is None else min(node.smallest, conv_id)
        if len(node.ids) == PIECE_IDS:
            self._pass_on_ids(node, len(self.open) - 1)

    def _key(self, depth: int) -> bytes:
        return hashlib.sha256(self.path[: depth * DIGEST_BYTES]).digest()[:DIGEST_BYTES]

    def _pass_on_ids(self, node: _Node, depth: int) -> None:
        """Hash the ids gathered so far or, for a skeleton node, hand them on in order."""
        if not node.ids:
            return
        text = ",".join(map(str, node.ids)).encode()
        if depth <= self.skeleton_depth:
            self.emit((self._key(depth), None, *[None] * 8, self.number, node.pieces, text))
        elif node.ends is None:
            node.ends = hashlib.sha256(text)
        else:
            node.ends.update(b"," + text)
        node.pieces += 1
        node.ids = []

    def close_below(self, depth: int) -> None:
        while len(self.open) - 1 > depth:
            self._close()

    def _close(self) -> None:
        depth = len(self.open) - 1
        node = self.open.pop()
        in_skeleton, counts = depth <= self.skeleton_depth, depth > self.goes_on_depth
        self._pass_on_ids(node, depth)
        if counts and not node.n_children:
            node.leaves += 1
        node.saved += (node.n_convs - counts) * node.length
        if self.open:
            parent = self.open[-1]
            parent.n_convs += node.n_convs
            parent.n_children += counts
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.smallest = node.smallest if parent.smallest is None else min(parent.smallest, node.smallest)
        sums = (node.n_convs, node.n_children, node.leaves, node.saved)
        for conv_id, *rest in node.waiting:
            self.emit((None, None, conv_id, depth + 1, node.smallest, *rest, None, None, None))
        parent_key = self._key(depth - 1) if depth and depth - 1 <= self.skeleton_depth else None
        if in_skeleton:
            self.emit((self._key(depth), parent_key, node.smallest, depth, None, *sums, None, None, None, None))
            return
        ends = (node.ends or hashlib.sha256()).hexdigest()
        if depth and parent_key is None:
            parent.waiting.append((node.smallest, *sums, ends))
        else:
            self.emit((None, parent_key, node.smallest, depth, None, *sums, ends, None, None, None))

    def finish(self) -> None:
        self.close_below(-1)


def _walk(splitters: list[tuple[bytes, int]]) -> Callable:
    """Nodes and parts of nodes from rows sorted by shard, path and conversation."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _PARTS_ARROW, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_PARTS_ARROW)

        shard = None
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("shard", "path", "conv_id", "lengths")]
            for number, path, conv_id, lengths in zip(*columns, strict=True):
                if shard is None or shard.number != number:
                    if shard is not None:
                        shard.finish()
                    shard = _Shard(number, splitters, rows.append)
                shard.add(path, conv_id, lengths)
                if len(rows) >= 10000:
                    yield batch_of_rows()
        if shard is not None:
            shard.finish()
        if rows:
            yield batch_of_rows()

    return walk


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node from its pieces in order, each piece read once and let go."""
    node, running = None, None
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids)
            else:
                running.update(b"," + ids)
    if node is not None:
        done.append((node, running.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening sequence of turns, with the conversations that start with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further conversations, which count as having no
    turns. Turns are ordered by ``turn``, null first, equal ones by a digest of
    role and text; a null role or text is empty. Repeated rows are repeated
    turns. Rows without ``conv_id`` belong to no conversation and are left
    out. Without any conversation there is no node.

    Per node: ``conv_id``, its smallest member; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, nodes
    without children in its subtree, itself included; ``saved_tokens``, over its
    subtree, the characters of each node's last text once for every member but
    the first; ``ends_sha256``, a hash of the ids of the members that end there.

    A conversation's turn digests are held together, its texts never are.
    """
    paths = materialise(conversation_paths(turns, conversations), "paths")
    splitters = choose_splitters(paths)
    numbered = paths.mapInArrow(_shard_numbers(splitters), "conv_id bigint, path binary, lengths array<int>, shard int")
    dealt = numbered.repartitionById(len(splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    parts = materialise(dealt.mapInArrow(_walk(splitters), _PARTS), "trie-parts")

    pieces = parts.where("piece IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard", "piece")
    ends = pieces.select("node", "ids").mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    skeleton = parts.where("node IS NOT NULL AND piece IS NULL").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums
    )
    skeleton = skeleton.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    skeleton = materialise(skeleton.withColumn("parent_conv_id", F.lit(None).cast("long")), "skeleton")

    nodes = parts.where("node IS NULL").select("parent", *COLUMNS).unionByName(skeleton.select("parent", *COLUMNS))
    # At most one node per turn of a splitter path, of which there are at most MAX_SHARDS.
    parents = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_id")))
    named = nodes.join(parents, "parent", "left")
    return named.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent_id")).select(*COLUMNS)
