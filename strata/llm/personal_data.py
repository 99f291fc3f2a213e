"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by patterns. Each one found is a protected
entity. Over the whole corpus, a word that stands next to an entity in a large
share of its occurrences tells almost as much as the entity itself: the
pointwise mutual information of the two, relative to the information of the
entity, is the word's disclosure. Entities are generalised to their kind, and
words that disclose too much are removed wherever they stand, as far from any
entity they still give it away. Everything is built-in column expressions and
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import find_spans
from strata.llm.storage import materialise, read_table
from strata.operators.key_filter import mark_possible, possible_matches

# A match starts where the last one ended or where no character of its first
# part stands before it, which keeps long runs from being tried again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Chains of 16 to 19 digits with single spaces or dashes between them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
LETTERS = r"^\p{P}*(\p{L}{3,})\p{P}*$"
# Characters on each side of an entity whose words are its context.
CONTEXT_CHARS = 60
# A word is removed from this disclosure on, if it stood next to the entity so many times.
MOST_DISCLOSURE = 0.9
LEAST_SEEN = 3


def _valid(kind: str, value: Column) -> Column:
    """The check that a match must pass."""
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", F.translate(value, " -", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _entities_of(kind: str, text: Column) -> Column:
    found = F.filter(find_spans(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
    part = lambda span, name: span[name].alias(name)
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), *(part(s, name) for name in ("start", "end", "value"))))


def entity_spans(text: Column) -> Column:
    """Entities of all kinds: kind, start, end and value, by kind and then start."""
    return F.concat(*(_entities_of(kind, text) for kind in PATTERNS))


def _term(word: Column) -> Column:
    """A word without case and outer punctuation; null if it isn't a word of three letters or more."""
    return F.nullif(F.lower(F.regexp_extract(word, LETTERS, 1)), F.lit(""))


def _context_words(entities: DataFrame) -> DataFrame:
    """Whole words near each entity: ``row``, ``entity``, ``term``, ``start`` and ``end``."""
    first = F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0))
    sides = F.array(
        F.struct(first.alias("at"), F.substring("text", first + 1, F.col("start") - first).alias("part")),
        F.struct(F.col("end").alias("at"), F.substring("text", F.col("end") + 1, F.lit(CONTEXT_CHARS)).alias("part")),
    )
    near = entities.select("row", "entity", F.col("start").alias("from"), F.col("end").alias("to"), F.length("text").alias("size"), F.explode(sides).alias("side"))
    words = near.select("*", F.explode(find_spans(F.col("side.part"), WORD)).alias("word"))
    start, end = F.col("side.at") + F.col("word.start"), F.col("side.at") + F.col("word.end")
    # A word that touches an edge of the context may go on beyond it, or into the entity.
    whole = ((start > F.col("from") - CONTEXT_CHARS) | (start == 0)) & ((end < F.col("to") + CONTEXT_CHARS) | (end == F.col("size")))
    whole &= (end != F.col("from")) & (start != F.col("to"))
    words = words.where(whole).select("row", "entity", _term(F.col("word.value")).alias("term"), start.alias("start"), end.alias("end"))
    return words.where("term is not null").distinct()


def disclosing_terms(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every ``term`` that discloses too much of some entity.

    Only terms seen next to an entity often enough are counted over the whole
    corpus. All others are merely added up.
    """
    together = contexts.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    around = together.groupBy("entity").agg(F.sum("together").alias("around"))
    often = materialise(together.where(F.col("together") >= LEAST_SEEN).join(around, "entity"), "often")

    terms = mark_possible(_terms_of(documents), "term", often.select("term"), "counted")
    words = terms.groupBy(F.when(F.col("counted"), F.col("term")).alias("term")).agg(F.count(F.lit(1)).alias("n"))
    words = materialise(words, "words")
    total = F.lit(float(words.agg(F.sum("n")).first()[0] or 1))
    information = -F.log2(F.col("around") / total)
    shared = F.log2(F.col("together") * total / (F.col("n") * F.col("around")))
    return often.join(words, "term").where(shared >= MOST_DISCLOSURE * information).select("term").distinct()


def _terms_of(texts: DataFrame, *columns: str) -> DataFrame:
    """Every occurrence of a ``term`` in the texts."""
    words = texts.select(*columns, F.explode(F.split("text", f"{SPACE}+")).alias("word"))
    return words.withColumn("term", _term(F.col("word"))).where("term is not null")


def _wanted_words(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """For each text with some of the ``terms``, by its digest ``of``: a ``pattern`` that matches all their occurrences."""
    held = possible_matches(_terms_of(texts, "of"), "term", terms).distinct().join(terms, "term", "left_semi")
    any_of = F.array_join(F.sort_array(F.collect_set(F.regexp_extract("word", LETTERS, 1))), "|")
    pattern = F.concat(F.lit(rf"(?<!{WORD[:-1]})\p{{P}}*+(?:"), any_of, F.lit(rf")\p{{P}}*+(?!{WORD[:-1]})"))
    return held.groupBy("of").agg(pattern.alias("pattern"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans`` (kind, start, end), by kind and then start.

    Null texts are empty. Repeated rows each have their own; other columns are ignored.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("of", F.md5("text"))
    found = documents.select("of", "text", entity_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    found = materialise(found.withColumn("row", F.monotonically_increasing_id()), "entities")
    entities = found.select("row", "text", F.explode("spans").alias("span"))
    entities = entities.select("row", "text", F.xxhash64("span.kind", "span.value").alias("entity"), "span.start", "span.end")
    contexts = materialise(_context_words(entities), "contexts")
    disclosing = materialise(disclosing_terms(documents, contexts), "disclosing")
    wanted = materialise(_wanted_words(documents, disclosing), "wanted")

    # What a text holds depends on the text alone, so it is found once for equal ones.
    place = lambda span, kind: F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    of_text = found.select("of", F.transform("spans", lambda span: place(span, span["kind"])).alias("entities")).dropDuplicates(["of"])
    texts = possible_matches(documents.select("of", "text"), "of", wanted).join(wanted, "of").dropDuplicates(["of"]).join(of_text, "of", "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    apart = lambda term: ~F.exists(F.coalesce("entities", none), lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))
    terms = F.transform(F.filter(find_spans(F.col("text"), F.col("pattern")), apart), lambda span: place(span, F.lit("term")))
    terms = texts.select("of", terms.alias("terms"))
    spans = F.concat(F.coalesce("entities", none), F.coalesce("terms", none)).alias("spans")
    return documents.select("doc_id", "of").join(of_text, "of", "left").join(terms, "of", "left").select("doc_id", spans)


def redact(text: Column, spans: Column) -> Column:
    """The text with entities replaced by their kind in angle brackets, and terms removed."""
    in_order = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    label = lambda span: F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
    gap = lambda acc, to: F.substring(text, acc["at"] + 1, to - acc["at"])
    return F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, span: F.when(span["start"] < acc["at"], F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(acc["out"], gap(acc, span["start"]), label(span)).alias("out"))
        ),
        lambda acc: F.concat(acc["out"], gap(acc, F.length(text))),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity counts, their digest, and all spans of every document."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    entities = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_joined(entities), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
