"""Perplexity of texts under a hierarchical Pitman-Yor language model.

Words are dishes, their occurrences customers. The word before picks the
restaurant, by ``CONTEXT_BITS`` bits of its hash, so that frequent words have
one almost to themselves and very rare ones may share. All restaurants have one
parent, which seats a customer for each table of its children. Gibbs sweeps
draw the tables anew, given the parent's, and the later sweeps are averaged.

Counts of neighbouring words are merged in the tasks that read the texts and
dealt out in parts by their second word. A part is one row of arrays, and all
customers of a word are in one part, unless the word is so frequent that its
restaurants are divided among several; each of these takes the others to be like
itself while it draws. Only sums by restaurant, of fixed size, and the most
frequent pairs reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import materialise, read_table
from strata.llm.words import Words, mix, text_chunks

CONTEXT_BITS = 21
SWEEPS, BURN_IN = 6, 2
STRENGTH = 1.0
# Pairs with at least this fraction of all tokens (one in HEAD_SHARE) are scored where the texts are read.
HEAD_SHARE = 1 << 20
# Words with at least this fraction of all tokens may be divided among parts.
DIVIDED_SHARE = 1 << 12
# Tokens whose pairs make up a part.
PART_TOKENS = 1_000_000
# Tokens that are merged before they leave a task.
MERGED_TOKENS = 1_000_000
SMOOTHING = 0.1
END = np.uint64(mix(np.array([0xE0D], np.uint64))[0])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def token_stream(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a chunk's texts, each text followed by an end; the token before each, and its text."""
    n = len(words.first_word) - 1
    text = np.repeat(np.arange(n), np.diff(words.first_word) + 1)
    tokens = np.insert(words.hashes(), words.first_word[1:], END)
    before = np.roll(tokens, 1)  # before a text's first word stands an end
    if n:
        before[0] = END
    return tokens, before, text


def restaurant(words: np.ndarray) -> np.ndarray:
    """The restaurant of what follows each word."""
    return (words >> np.uint64(64 - CONTEXT_BITS)).astype(np.int32)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of many texts with their tokens, the restaurant of each, and its row."""
    rows, parts, size, count = [], [], 0, 0

    def joined():
        return pa.Table.from_batches(rows), *(np.concatenate(part) for part in zip(*parts, strict=True))

    for batch in batches:
        for first, end, chunk in text_chunks(batch.column("text")):
            tokens, before, text = token_stream(chunk)
            rows.append(batch.slice(first, end - first))
            parts.append((tokens, restaurant(before), (text + count).astype(np.int32)))
            size, count = size + len(tokens), count + end - first
            if size >= MERGED_TOKENS:
                yield joined()
                rows, parts, size, count = [], [], 0, 0
    if parts:
        yield joined()


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted array, -1 where it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _pair_keys(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash per word and restaurant."""
    return words + (places.astype(np.uint64) + np.uint64(1)) * _FACTOR


def _in_order(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Positions that sort by word, then restaurant."""
    low = np.uint64((1 << CONTEXT_BITS) - 1)
    order = np.argsort((words & ~low) | places.astype(np.uint64))  # one sort does, unless words differ in their low bits only
    found = words[order]
    return order if np.all(found[1:] >= found[:-1]) else np.lexsort((places, words))


def _changes(words: np.ndarray) -> np.ndarray:
    """Where a sorted array has a new value."""
    return np.append(np.ones(min(1, len(words)), bool), words[1:] != words[:-1])


def _by_part(parts: np.ndarray) -> np.ndarray:
    """Positions that sort by part and keep the order within; short numbers sort faster."""
    return np.argsort(parts.astype(np.uint16) if len(parts) and parts.max() < 1 << 16 else parts, kind="stable")


def _lists(part: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per part with its values as lists; ``part`` is sorted."""
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = pa.array(np.append(starts, len(part)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v.view(np.int64) if v.dtype == np.uint64 else v)) for v in values.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[starts]), *lists], names=["part", *values])


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """All values of a column of lists, one after another."""
    column = table.column(name)
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)


def _by_restaurant(sums: DataFrame) -> np.ndarray:
    """Total ``n`` of each ``place`` as one array of fixed size."""
    rows = sums.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << CONTEXT_BITS)
    totals[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return totals


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables at which the customers of each dish sit.

    ``new_table`` is the weight of opening a table, from the dish's share in
    the parent. The first customer opens one. The others come in groups of an
    eighth of those seated, one by one at first, so that the time grows with
    the logarithm of the customers.
    """
    tables = (customers > 0).astype(float)
    rows = np.flatnonzero(customers > 1)
    seated = 1
    while len(rows):
        group = np.minimum(max(1, seated // 8), customers[rows] - seated)
        chance = new_table[rows] / (new_table[rows] + seated - discount * tables[rows])
        tables[rows] += random.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        tables[rows] = np.minimum(tables[rows], customers[rows])
        rows = rows[customers[rows] > seated]
    return tables


def _discount(once: float, twice: float) -> float:
    """Discount estimated from how many counts are one and two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


class PitmanYorModel:
    """A fitted model: ``parts`` of the counts with their seating, and sums over all of them."""

    def __init__(self, documents: DataFrame, part_tokens: int = PART_TOKENS):
        """Learn from the texts of all ``documents``; a null text is an empty one."""
        texts = documents.select("text")
        self.customers = _by_restaurant(texts.mapInArrow(_count_contexts, "place int, n bigint"))
        self.tokens = int(self.customers.sum())
        self.n_parts = max(1, -(-self.tokens // part_tokens))
        # Each word is also a context, so its restaurant has at least as many customers as it has occurrences.
        self.divided = np.flatnonzero((self.customers * DIVIDED_SHARE >= self.tokens) & (self.customers > part_tokens))
        self.divisions = np.ceil(self.customers[self.divided] / part_tokens).astype(np.int64)
        counts = materialise(self._count(texts), "pair-counts")

        sizes = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice", "words", "words_once", "words_twice"))).first()
        self.discount, self.root_discount = _discount(*sizes[:2]), _discount(*sizes[3:])
        excess = _by_restaurant(counts.select("place", "n").mapInArrow(_excess, "place int, n double"))
        tables = self.customers - excess
        opening = texts.sparkSession.sparkContext.broadcast((STRENGTH + self.discount * tables).astype(np.float32))
        seating = materialise(self._seat(counts, opening, tables.sum(), sizes[2]), "seating")
        opening.destroy()
        self.seating = seating
        self.parts = counts.select("part", "word", "pairs", "place", "n").join(seating.select("part", "count", "own", "tables"), "part")
        excess = _by_restaurant(seating.select("place", "n", "tables").mapInArrow(_excess, "place int, n double"))
        self.tables = (self.customers - excess).sum()
        sizes_and_tables = self.customers.astype(np.float32), (self.customers - excess).astype(np.float32)
        self.restaurants = texts.sparkSession.sparkContext.broadcast(sizes_and_tables)

        # Words in several parts, added up: at most DIVIDED_SHARE frequent ones and those that share their hash bits.
        whole = self._divided_words().groupBy("word").agg(F.sum("n").alias("n"), F.sum("own").alias("own")).toArrow()
        word = whole.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        self.whole = word[order], whole.column("n").to_numpy()[order], whole.column("own").to_numpy()[order]
        undivided, root_tables = seating.agg(F.coalesce(F.sum("undivided"), F.lit(0)), F.coalesce(F.sum("root_tables"), F.lit(0.0))).first()
        self.vocabulary = undivided + len(word)
        self.new = (STRENGTH + self.root_discount * root_tables) / (self.vocabulary + 1)

    def division(self, words: np.ndarray) -> np.ndarray:
        """Among how many parts each word's restaurants are divided."""
        at = _place(self.divided, restaurant(words))
        return np.where(at >= 0, self.divisions[at], 1) if len(self.divided) else np.ones(len(words), np.int64)

    def part(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The part that holds each word's customers in a restaurant."""
        share = (places % self.division(words)).astype(np.uint64)
        return (mix(words + share * _FACTOR) % np.uint64(self.n_parts)).astype(np.int64)

    def _count(self, texts: DataFrame) -> DataFrame:
        """One row per part: its words, the restaurants each is served in, and how often."""
        part = _without_data(self).part

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tokens, places, _ in _gathered(batches):
                order = _in_order(tokens, places)
                tokens, places = tokens[order], places[order]
                first = np.flatnonzero(_changes(tokens) | _changes(places))
                word, place, n = tokens[first], places[first], np.diff(np.append(first, len(tokens)))
                to = part(word, place)
                order = _by_part(to)
                yield _lists(to[order], word=word[order], place=place[order], n=n[order])

        def merge(rows: pa.Table) -> pa.Table:
            word, place, n = _flat(rows, "word").view(np.uint64), _flat(rows, "place"), _flat(rows, "n")
            order = _in_order(word, place)
            word, place = word[order], place[order]
            new_word = _changes(word)
            pairs = np.flatnonzero(new_word | _changes(place))
            n, word, place = np.add.reduceat(n[order], pairs), word[pairs], place[pairs]
            first = np.flatnonzero(new_word[pairs])
            served = np.diff(np.append(first, len(word)))
            columns = {
                "part": rows.column("part")[0].as_py(), "word": word[first].view(np.int64), "pairs": served, "place": place, "n": n,
                "once": int((n == 1).sum()), "twice": int((n == 2).sum()),
                "words": len(first), "words_once": int((served == 1).sum()), "words_twice": int((served == 2).sum()),
            }
            return pa.table({name: pa.array([value]) for name, value in columns.items()})

        lists = "part bigint, word array<bigint>, {}place array<int>, n array<bigint>"
        merged = lists.format("pairs array<bigint>, ") + ", once bigint, twice bigint, words bigint, words_once bigint, words_twice bigint"
        return texts.mapInArrow(run, lists.format("")).groupBy("part").applyInArrow(merge, merged)

    def _seat(self, counts: DataFrame, opening: Broadcast, total: float, words: int) -> DataFrame:
        """One row per part: all words, what each has of its own in the parent, and pairs seen more than once with their average tables."""
        discount, root_discount = self.discount, self.root_discount
        new = (STRENGTH + root_discount * words) / (words + 1)
        division = _without_data(self).division

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                word, pairs, place, n = (_flat(row, name) for name in ("word", "pairs", "place", "n"))
                random = np.random.default_rng(row.column("part")[0].as_py())
                first, again = np.cumsum(pairs) - pairs, np.flatnonzero(n > 1)
                of, parts = np.repeat(np.arange(len(word)), pairs)[again], division(word.view(np.uint64))
                drawn, mean, own, root = np.ones(len(n)), np.zeros(len(again)), np.zeros(len(word)), 0.0
                for sweep in range(SWEEPS):
                    customers = np.add.reduceat(drawn, first) * parts
                    root_tables = seat(customers.astype(np.int64), np.full(len(word), new), root_discount, random)
                    chance = (customers - root_discount * root_tables + new) / (STRENGTH + total)
                    drawn[again] = seat(n[again], opening.value[place[again]] * chance[of], discount, random)
                    if sweep >= BURN_IN:
                        mean += drawn[again] / (SWEEPS - BURN_IN)
                        own += (np.add.reduceat(drawn, first) - root_discount * root_tables / parts) / (SWEEPS - BURN_IN)
                        root += (root_tables / parts).sum() / (SWEEPS - BURN_IN)
                columns = {
                    "part": row.column("part")[0].as_py(), "word": word, "count": np.add.reduceat(n, first), "own": own,
                    "pairs": np.bincount(of, minlength=len(word)), "place": place[again], "n": n[again], "tables": mean.astype(np.float32),
                    "root_tables": root, "undivided": int((parts == 1).sum()),
                }
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in columns.values()], names=list(columns))

        schema = (
            "part bigint, word array<bigint>, count array<bigint>, own array<double>, pairs array<bigint>, place array<int>, "
            "n array<bigint>, tables array<float>, root_tables double, undivided bigint"
        )
        return counts.select("part", "word", "pairs", "place", "n").mapInArrow(run, schema)

    def _divided_words(self) -> DataFrame:
        division = _without_data(self).division

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                several = division(_flat(batch, "word").view(np.uint64)) > 1
                columns = [pa.array(_flat(batch, name)[several]) for name in ("word", "count", "own")]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "own"])

        return self.seating.select("word", "count", "own").mapInArrow(run, "word bigint, n bigint, own double")

    def lookup(self) -> Callable[[pa.Table | None, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from a part's row, words and restaurants to the words' counts and their chances there."""
        restaurants, whole, new, discount, total = self.restaurants, self.whole, self.new, self.discount, self.tables

        def find(row: pa.Table | None, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            count, own, seated = np.zeros(len(words), np.int64), np.zeros(len(words)), np.zeros(len(words))
            if row is not None and len(row):
                word, pairs, place, n = (_flat(row, name) for name in ("word", "pairs", "place", "n"))
                word = word.view(np.uint64)
                at = _place(word, words)
                known = at >= 0
                count[known] = _flat(row, "count")[at[known]]
                own[known] = _flat(row, "own")[at[known]]
                rest = n - discount
                rest[n > 1] = n[n > 1] - discount * _flat(row, "tables")
                # Words are in order and so are the restaurants of each, so the pairs are too.
                order = (np.repeat(np.arange(len(word)), pairs) << CONTEXT_BITS) + place
                pair = _place(order, (at << CONTEXT_BITS) + places)
                seated[pair >= 0] = rest[pair[pair >= 0]]
            at = _place(whole[0], words)
            count[at >= 0], own[at >= 0] = whole[1][at[at >= 0]], whole[2][at[at >= 0]]
            inherited = (own + new) / (STRENGTH + total)
            customers, tables = restaurants.value
            return count, (seated + (STRENGTH + discount * tables[places]) * inherited) / (STRENGTH + customers[places])

        return find

    def frequent_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of frequent pairs in order, how often their word occurs, and their chances."""
        find, tokens = self.lookup(), self.tokens

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                frequent = _flat(row, "n") * HEAD_SHARE >= tokens
                word = np.repeat(_flat(row, "word").view(np.uint64), _flat(row, "pairs"))[frequent]
                place = _flat(row, "place")[frequent]
                columns = [_pair_keys(word, place).view(np.int64), *find(row, word, place)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "chance"])

        key, n, chance = (c.to_numpy() for c in self.seating.mapInArrow(run, "key bigint, n bigint, chance double").toArrow().columns)
        order = np.argsort(key.view(np.uint64))
        return key.view(np.uint64)[order], n[order], chance[order]


def _without_data(model: PitmanYorModel) -> PitmanYorModel:
    """A copy that knows only how words are dealt out, to send to tasks."""
    copy = object.__new__(PitmanYorModel)
    copy.n_parts, copy.divided, copy.divisions = model.n_parts, model.divided, model.divisions
    return copy


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, places, _ in _gathered(batches):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(places, return_counts=True)], names=["place", "n"])


def _excess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By how much the customers of each restaurant outnumber its tables; one table for each dish if none are given."""
    total = np.zeros(1 << CONTEXT_BITS)
    for batch in batches:
        n, place = _flat(batch, "n"), _flat(batch, "place")
        again = n > 1
        tables = _flat(batch, "tables") if "tables" in batch.schema.names else 1
        total += np.bincount(place[again], n[again] - tables, len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["place", "n"])


def score(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Log10 probability of every document's words and end, with an additive unigram baseline.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score``. Perplexity is ``10 ** (-score / n_tokens)``.
    Null texts are empty, and every row is scored by itself, whatever its id.
    """
    frequent, counts, chances = model.frequent_pairs()
    find, deal, n_parts = model.lookup(), _without_data(model).part, model.n_parts
    scale = model.tokens + SMOOTHING * (model.vocabulary + 1)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    results = ["first", "text", "n_known", "base_score", "score", "n_tokens", "doc_id"]

    def added(text: np.ndarray, n: np.ndarray, chance: np.ndarray, texts: int) -> dict[str, np.ndarray]:
        values = {"n_known": n > 0, "base_score": np.log10((n + SMOOTHING) / scale), "score": np.log10(chance)}
        kinds = np.int32, np.float64, np.float32
        return {name: np.bincount(text, value, texts).astype(kind) for (name, value), kind in zip(values.items(), kinds, strict=True)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, places, text in _gathered(batches):
            at = _place(frequent, _pair_keys(tokens, places))
            here = at >= 0
            first = rows.column("row")[0].as_py()
            # The documents themselves, with what is known of them here, go to any part.
            own = {"text": np.arange(len(rows), dtype=np.int32), **added(text[here], counts[at[here]], chances[at[here]], len(rows))}
            own["n_tokens"] = np.bincount(text, minlength=len(rows)).astype(np.int32)
            to = np.full(len(rows), int(mix(np.array([first], np.uint64))[0]) % n_parts)
            ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id").combine_chunks())
            lists = _lists(to, **own)
            nothing = pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([lists.column(0), *nothing, pa.array([first]), *lists.columns[1:], ids], names=["part", "word", "place", *results])
            rest = np.flatnonzero(~here)
            if len(rest):
                rest = rest[np.argsort(tokens[rest])]
                word, place, text = tokens[rest], places[rest], text[rest]
                to = deal(word, place)
                order = _by_part(to)
                asked = _lists(to[order], word=word[order], place=place[order], text=text[order])
                texts, empty = asked.column("text"), [pa.nulls(len(asked), column.type) for column in (*lists.columns[2:], ids)]
                columns = [*asked.columns[:3], pa.array(np.full(len(asked), first)), texts, *empty]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "word", "place", *results])

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        """Sums for each text asked about, in one row for all texts that were read together."""
        is_own = pc.is_valid(asked.column("doc_id"))
        own, asked = asked.filter(is_own).select(results), asked.filter(pc.invert(is_own))
        if not len(asked):
            return own
        first = asked.column("first").to_numpy()
        row = np.repeat(first, pc.list_value_length(asked.column("text")).to_numpy()) + _flat(asked, "text")
        row, text = np.unique(row, return_inverse=True)
        sums = added(text, *find(part, _flat(asked, "word").view(np.uint64), _flat(asked, "place")), len(row))
        first = np.unique(first)
        first = first[np.searchsorted(first, row, "right") - 1]
        lists = _lists(first, text=(row - first).astype(np.int32), **sums)
        unused = [pa.nulls(len(lists), own.schema.field(name).type) for name in results[-2:]]
        return pa.concat_tables([own, pa.table([*lists.columns, *unused], names=results).cast(own.schema)])

    def add_up(rows: pa.Table) -> pa.Table:
        ids, text = rows.column("doc_id").combine_chunks().flatten(), _flat(rows, "text")
        sums = {name: np.bincount(text, _flat(rows, name), len(ids)) for name in results[2:5]}
        return pa.table({"doc_id": ids, "n_tokens": _flat(rows, "n_tokens").astype(np.int64), **sums, "n_known": sums["n_known"].astype(np.int64)})

    lists = f"first bigint, text array<int>, n_known array<int>, base_score array<double>, score array<float>, n_tokens array<int>, doc_id array<{id_type}>"
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    asked = rows.mapInArrow(read, f"part bigint, word array<bigint>, place array<int>, {lists}")
    answered = asked.groupBy("part").cogroup(model.parts.groupBy("part")).applyInArrow(answer, lists)
    schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    return answered.groupBy("first").applyInArrow(add_up, schema)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them; the rest is held out."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = PitmanYorModel(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
