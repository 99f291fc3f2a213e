"""Rule-based quality filter: a cascade that stops at a document's first failed rule.

The verdict doesn't depend on the order of the rules, but the time does. Each
rule's cost and share of rejected documents are measured on a sample, and the
rules run in descending order of rejections per cost. Everything is built-in
column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import materialise, read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
# Most words in repeated three-word windows, in percent of all words.
MOST_REPEATED_PERCENT = 50
# About as many rows as the rules' costs and rejections are measured on.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition on ``text`` (never null) under which a document is rejected."""

    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in three-word windows found twice or more.

    Every window becomes one integer, its hash above and its position below.
    Sorted, equal windows are neighbours; the positions of those with an equal
    neighbour give the words covered. The time is n log n in the words of a
    text, however often they repeat.
    """

    def covered(words: Column, low: Column) -> Column:
        hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)])
        packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: hashed(i).bitwiseAND(F.bitwise_not(low)) + i)
        return _let(F.sort_array(packed), lambda windows: counted(windows, low))

    def counted(windows: Column, low: Column) -> Column:
        same = lambda a, b: a.bitwiseOR(low) == b.bitwiseOR(low)
        found = F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))
        return F.aggregate(
            F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low))),
            F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
            lambda acc, at: F.struct(
                (at + 3).alias("end"), (acc["words"] + at + 3 - F.greatest(acc["end"], at)).alias("words")
            ),
            lambda acc: acc["words"],
        )

    # The bits that hold a position.
    low = lambda words: F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 1))).cast("long") - 1
    count = _let(words, lambda w: F.when(F.size(w) >= 3, _let(low(w), lambda bits: covered(w, bits))))
    return F.coalesce(count, F.lit(0).cast("long"))


def count_of(text: str, pattern: str) -> Column:
    """Number of matches of a pattern."""
    return F.regexp_count(F.col(text), F.lit(pattern))


def repeated_lines(text: str) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def default_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose in any language written with spaces."""
    words = count_of(text, WORD)
    return [
        Rule("few words", words < LEAST_WORDS),
        Rule("many symbols", 10 * count_of(text, SYMBOL) > words),
        Rule("mostly capitals", 2 * count_of(text, r"\p{Lu}") > count_of(text, r"\p{L}")),
        Rule("repeated lines", 10 * repeated_lines(text) > 3 * F.size(F.split(F.col(text), "\n"))),
        Rule("very long words", F.length(text) > 20 * words),
    ]


def order_rules(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second on a sample, best first."""
    # Every task draws its share, so the sample is as spread out as the documents.
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).sample(fraction, seed=1)
    sample = materialise(texts, "rule-sample")
    sample.agg(F.max(F.length("text"))).collect()  # the first query on a table also lists its files
    value = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        value[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -value[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the text; later rules aren't evaluated after a rejection."""
    return reduce(lambda rest, rule: F.when(rule.rejects, False).otherwise(rest), reversed(rules), F.lit(True))


def with_counts(documents: DataFrame) -> DataFrame:
    """Add word, symbol, repeated line and repeated word counts of ``text``."""
    counted = documents.withColumn("_words", words_of(F.col("text")))
    return counted.withColumns(
        {
            "n_repeat_words": repeated_words(F.col("_words")),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": count_of("text", SYMBOL).cast("long"),
            "n_dup_lines": repeated_lines("text").cast("long"),
        }
    ).drop("_words")


def repeats_itself(repeated: Column, words: Column) -> Column:
    """Too many of the words lie in repeated windows."""
    return 100 * repeated > MOST_REPEATED_PERCENT * words


def keep_good(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``documents`` without those that a rule rejects or that repeat themselves.

    Null and empty texts have too few words. The costly count of repeated
    words is only made for texts that pass the other rules.
    """
    rules = order_rules(documents, default_rules("text") if rules is None else rules)
    names = documents.columns
    rows = documents.withColumn("text", F.coalesce("text", F.lit(""))).where(passes(rules))
    return rows.where(~repeats_itself(repeated_words(words_of(F.col("text"))), count_of("text", WORD))).select(*names)


def quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict, for every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = order_rules(documents, default_rules())
    counted = with_counts(documents)
    repeats = repeats_itself(F.col("n_repeat_words"), F.col("n_words"))
    counted = counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(passes(rules)).alias("kept"),
    )
