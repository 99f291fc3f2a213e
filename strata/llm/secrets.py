"""Secrets in texts: a random forest tells real credentials from look-alikes.

Candidates are long unbroken strings of letters, digits and a few signs, and
whatever is assigned to a credential word, however short. The forest sees their
length, how their characters follow each other, how many of their letters are
covered by words of the dictionary, whether they are part of a path, and the
words around them. It is trained on labelled findings. The dictionary holds the
frequent words of the corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import find_spans
from strata.llm.sampling import lowest_hashes
from strata.llm.storage import materialise, read_table

# The value after a credential word and = or :, with or without quotes; else a long string.
_ASSIGNED_VALUE = r"(?<=[=:\s\"'])(?<=(?i:passw|secret|token|key|credential|auth)[A-Za-z_]{0,8}[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"'=:][^\s\"']*+"
CANDIDATE = rf"{_ASSIGNED_VALUE}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+"
CONTEXT_CHARS = 40
CREDENTIAL_WORD = r"(?i)(?:passw|secret|token|api.?key|credential|auth)"
# Formats that are labelled as secrets: an access key id, and a long value assigned to a credential.
KNOWN_KEY = r"^AKIA[0-9A-Z]{16}$"
ASSIGNED = r"(?i)(?:password|secret|token|key)\s*[=:]\s*[\"']?$"
# Most labelled findings of each label that the forest is trained on.
SAMPLE_PER_LABEL = 5000
TREES, DEPTH = 20, 6
FEATURES = ["length", "kinds", "switches", "digits", "vowels", "common", "covered", "in_path", "credential_words", "words_before"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``start``, ``end``, ``value`` and the text ``before`` and ``after`` it.

    Null and empty texts have none.
    """
    found = documents.select("doc_id", "text", F.explode(find_spans(F.col("text"), CANDIDATE)).alias("span"))
    first = F.greatest(F.col("span.start") - CONTEXT_CHARS, F.lit(0))
    return found.select(
        "doc_id", "span.start", "span.end", "span.value",
        F.substring("text", first + 1, F.col("span.start") - first).alias("before"),
        F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT_CHARS)).alias("after"),
    )


def word_counts(documents: DataFrame) -> DataFrame:
    """Every lower-case word of 2 to 12 ASCII letters with its occurrences ``n``."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word")).where(F.length("word").between(2, 12))
    return materialise(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")


def _at_least(counts: DataFrame, column: str, share: float) -> list[str]:
    """Values that make up at least ``share`` of all occurrences; at most ``1 / share``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(row[column] for row in counts.where(F.col("n") >= share * total).collect())


def common_pairs(words: DataFrame, share: float = 0.002) -> list[str]:
    """Letter pairs that make up at least ``share`` of those in the words."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    return _at_least(materialise(words.select(pair.alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")), "pairs"), "pair", share)


def dictionary(words: DataFrame, share: float = 0.0005) -> list[str]:
    """Words of three letters or more that make up at least ``share`` of all such words, long ones first."""
    return sorted(_at_least(words.where(F.length("word") >= 3), "word", share), key=lambda word: (-len(word), word))


def with_features(candidates: DataFrame, pairs: list[str], words: list[str]) -> DataFrame:
    """Add the forest's inputs, given the common letter pairs and the words of the dictionary."""
    value, around = F.col("value"), F.concat("before", F.lit(" "), "after")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    kinds: Column = sum(value.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]", "[+/_-]"))
    common = share(f"(?i)(?:{'|'.join(pairs)})") if pairs else F.lit(0.0)
    uncovered = F.regexp_replace(value, f"(?i)(?:{'|'.join(words)})", "") if words else value
    letters = lambda text: F.regexp_count(text, F.lit("[A-Za-z]"))
    covered = F.when(letters(value) > 0, 1 - letters(uncovered) / letters(value)).otherwise(0.0)
    return candidates.withColumns(
        {
            "length": F.length(value),
            "kinds": kinds,
            "switches": share(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
            "digits": share("[0-9]"),
            "vowels": share("(?i)[aeiou]"),
            "common": common,
            "covered": covered,
            "in_path": (value.contains("/") | F.col("before").rlike(r"[./:]$") | F.col("after").rlike(r"^[./]\w")).cast("int"),
            "credential_words": F.regexp_count(around, F.lit(CREDENTIAL_WORD)),
            "words_before": F.regexp_count("before", F.lit(r"\p{L}{2,}")),
        }
    )


def _vectors(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)


def train(findings: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> RandomForestClassificationModel | None:
    """Fit on findings with the forest's inputs and ``label`` (1: a secret); None unless both labels occur."""
    rows = [lowest_hashes(findings.where(F.col("label") == label), per_label, "doc_id", "start") for label in (0, 1)]
    sample = materialise(rows[0].unionByName(rows[1]).select(*FEATURES, F.col("label").cast("double").alias("label")), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    # The copy leaves out the training summary, which holds the session and can't be sent to executors.
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(_vectors(sample)).copy()


def classify(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score``, the chance that a finding is a secret; without a model, 0.5."""
    if model is None:
        return findings.withColumn("score", F.lit(0.5))
    scored = model.transform(_vectors(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def label_by_format(findings: DataFrame) -> DataFrame:
    """Add ``label``: 1 for known key formats and assigned credentials, 0 for the rest."""
    secret = F.col("value").rlike(KNOWN_KEY) | (F.col("before").rlike(ASSIGNED) & F.col("value").rlike("[0-9]"))
    return findings.withColumn("label", secret.cast("int"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate of every document with its chance of being a secret.

    The forest learns from findings of half the documents, labelled by format.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    words = word_counts(documents)
    findings = materialise(with_features(find_candidates(documents), common_pairs(words), dictionary(words)), "candidates")
    training = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    scored = classify(findings, train(label_by_format(findings.where(training))))
    return scored.select(
        "doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), (~training).alias("held_out"), "score", (F.col("score") >= 0.5).alias("is_secret")
    )
