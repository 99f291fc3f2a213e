"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, language_id, mixing, near_dedup, personal_data, pitman_yor, quality_classifier, quality_rules, secrets
from strata.operators.components import connected_components

TEXTS = "doc_id bigint, text string"
# Awkward rows: null, empty, blank, repeated, one long word, mixed white space, characters outside the basic plane.
ODD = [None, "", " \n\t ", "a", "a b", "ab", "ab ", "x" * 3000, "don't  stop\n\nnow   \U0001f600 café 12½", "one two " * 400, "a b", "ab"]


def odd_documents(spark):
    """The awkward texts, an equal row twice, and columns whose names operators use inside."""
    rows = [(i, text, "old", 1) for i, text in enumerate(ODD)] + [(3, "a", "old", 1), (None, "a", "old", 1)]
    return spark.createDataFrame(rows, f"{TEXTS}, digest string, size int")


def word_soup(seed: int, words: int, vocabulary: int = 5000) -> list[str]:
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(vocabulary)}" for _ in range(words)]


def test_bpe_equals_a_reference_encoder_and_decodes_back(spark):
    path = bpe.default_rank_path()
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    decoded = bpe.decode(bpe.encode(odd_documents(spark), path), path).collect()
    assert len(decoded) == len(ODD) + 2
    for row in decoded:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_duplicates(odd_documents(spark)).collect()}
    # "a b" and "ab " are the longest of the texts that read "ab"; blank texts equal empty ones.
    assert {(4, 4, 5, True), (5, 4, 5, False), (6, 4, 5, False), (10, 4, 5, False), (11, 4, 5, False)} <= found
    assert {(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)} <= found
    assert {(3, 3, 3, True), (None, 3, 3, False)} <= found
    kept = exact_dedup.drop_duplicates(odd_documents(spark))
    assert kept.columns == ["doc_id", "text", "digest", "size"]
    assert sorted((r.doc_id, r.digest, r.size) for r in kept.collect()) == [(i, "old", 1) for i in (2, 3, 4, 7, 8, 9)]


def test_texts_that_share_a_digest_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "a c")], TEXTS)
    found = exact_dedup.find_duplicates(rows, digest=lambda text: F.lit("same"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()} == {(1, 1, 2), (2, 1, 2), (3, 3, 1)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    texts = list(ODD)
    for group in range(12):
        base = word_soup(group, 300)
        texts.append(" ".join(base))
        for copy in range(5):
            edited = list(base)
            for at in random.Random(100 * group + copy).sample(range(300), 1 + 2 * copy):
                edited[at] = "new"
            texts.append(" ".join(edited))
    # One large group whose members, each with edits of its own, lie on both sides of the limit.
    base = word_soup(99, 150)
    for copy in range(80):
        edited = list(base)
        for at in random.Random(5000 + copy).sample(range(150), 1 + copy % 6):
            edited[at] = f"own{copy % 40}"
        texts.append(" ".join(edited))
    words = [(text or "").encode().split() for text in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    found = near_dedup.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), TEXTS), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_copies_similar_by_four_fifths_are_dropped(spark):
    base = word_soup(7, 204)
    edited = ["new" if at in (20, 60, 100, 140) else word for at, word in enumerate(base)]  # 180 of 220 shingles in common
    documents = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], TEXTS)
    assert [r.doc_id for r in near_dedup.drop_near_duplicates(documents).collect()] == [1]
    assert near_dedup.drop_near_duplicates(documents, 85).count() == 2


def test_quality_counts_equal_plain_python(spark):
    rows = spark.createDataFrame(list(enumerate([*ODD, "x # y\nx # y\n\n\nx # y", "a a a a b c a a a"])), TEXTS).fillna("")
    for row in quality_rules.with_counts(rows).collect():
        words = row.text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in row.text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        if " " not in row.text:  # Python also splits there
            assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text))


def test_quality_filter_keeps_prose(spark):
    prose = " ".join(word_soup(1, 80))
    rows = [(1, prose), (2, "# " * 80), (3, "again and again " * 40), (4, prose.upper()), (5, None), (6, "short")]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, TEXTS))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_mix_meets_targets_and_repeats_nothing_too_often(spark):
    sizes = {"a": 40, "b": 10, "c": 30, None: 20}
    rows = [(i * 10 + k, "w " * (n + k % 3), s) for i, (s, n) in enumerate(sizes.items()) for k in range(10)]
    documents = spark.createDataFrame([*rows, (99, None, "a"), (98, "", "b")], f"{TEXTS}, source string")
    weights = mixing.repeating_weights(documents)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    mixed = mixing.mix(documents, weights)
    assert mixed.columns == documents.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert max(copies.values()) <= mixing.MOST_REPEATS
    assert copies == Counter(r.doc_id for r in mixing.mix(documents, weights).collect())
    targets = mixing.source_targets(
        spark.createDataFrame([("a", 100, 5), ("b", 10, 5), ("c", 90, 1)], "source string, source_size bigint, weight int")
    )
    assert {r.source: pytest.approx(r.target) for r in targets.collect()} == {"a": 170 * 5 / 6, "b": 30.0, "c": 170 / 6}


def test_personal_data_and_redaction(spark):
    # Addresses and numbers are made up for the test.
    text = "é mail a@b.co now, 10.0.0.1 or 999.1.1.1, 4111 1111 1111 1111 and +1 (555) 123-4567"
    documents = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "nothing")], TEXTS)
    found = {(r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in personal_data.find_personal_data(documents).collect()}
    at = lambda part: (text.index(part), text.index(part) + len(part))
    spans = (("email", *at("a@b.co")), ("ip", *at("10.0.0.1")), ("card", *at("4111 1111 1111 1111")), ("phone", *at("+1 (555) 123-4567")))
    assert found == {(1, spans), (2, ()), (3, ())}
    clean = documents.where("doc_id = 1").select(personal_data.redact(F.col("text"), personal_data.entity_spans(F.col("text"))))
    assert clean.first()[0] == "é mail <email> now, <ip> or 999.1.1.1, <card> and <phone>"


def test_words_that_give_an_entity_away_are_found(spark):
    rows = [(i, f"write to Zanzibar at the z@b.co box {i}") for i in range(6)] + [(100 + i, "the box at the door " * 20) for i in range(50)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, TEXTS)).where("doc_id = 0").first()
    start = rows[0][1].index("Zanzibar")
    assert ("term", start, start + 8) in {(s.kind, s.start, s.end) for s in found.spans}
    assert not any(s.start == rows[0][1].index("the") for s in found.spans)


def test_language_model_baseline_and_gain(spark):
    texts = [" ".join(word_soup(seed, 120, vocabulary=300)) for seed in range(60)]
    documents = spark.createDataFrame(list(enumerate([*texts, *ODD])), TEXTS)
    model = pitman_yor.PitmanYorModel(documents.where("doc_id % 10 != 0"))
    split = lambda text: re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()) + ["end"]
    counts = Counter(word for i, text in enumerate([*texts, *ODD]) if i % 10 for word in split(text))
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    rows = {r.doc_id: r for r in pitman_yor.score(documents, model).collect()}
    assert (model.tokens, len(rows)) == (total, len(texts) + len(ODD))
    for i, text in enumerate([*texts, *ODD]):
        words = split(text)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(word in counts for word in words))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[word] + 0.1) / scale) for word in words))
        assert rows[i].score < 0


def test_classifiers_on_held_out_rows(spark):
    english, german = "the of and to in is that it was for".split(), "der die und in den von zu das mit sich".split()
    make = lambda seed, words: " ".join(random.Random(seed).choices(words, k=40))
    rows = [(i, make(i, german if i % 2 else english), "de" if i % 2 else "en") for i in range(300)]
    documents = spark.createDataFrame(rows, f"{TEXTS}, lang string")
    model = language_id.train(documents.where("doc_id < 200"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 34")], TEXTS)
    found = {r.doc_id: r.lang_pred for r in language_id.predict(documents.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and {found[i] for i in (1000, 1001, 1002)} == {"und"}

    labels = documents.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS label")
    votes = quality_classifier.train(documents, labels.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(documents.select("doc_id", "text").unionByName(odd), votes).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300)) and all(0 <= scores[i] <= 1 for i in (1000, 1001, 1002))


def test_secrets_are_told_from_long_words(spark):
    # Keys are random and made up for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{key(i)}" here' if i % 2 else "an extraordinarilylongword" + "abcdefgh"[i % 8] * 3 + " there") for i in range(80)]
    documents = spark.createDataFrame([*rows, (80, None), (81, "")], TEXTS)
    documents.observe("rows", F.count(F.lit(1)).alias("n")).collect()  # as every merge does before a scan in its session
    words = secrets.word_counts(documents)
    features = secrets.with_features(secrets.find_candidates(documents), secrets.common_pairs(words), secrets.dictionary(words))
    findings = secrets.label_by_format(features)
    scored = secrets.classify(findings, secrets.train(findings.where("doc_id < 50"))).collect()
    assert len(scored) == 80 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)


def test_values_of_credential_words_are_candidates_whatever_their_form(spark):
    # The passwords are made up for the test.
    text = 'password: f!x.9 and "api_key": "q@1~z", token=ab; a key is here, long-string_of/letters+1'
    found = {r.value for r in secrets.find_candidates(spark.createDataFrame([(1, text)], TEXTS)).collect()}
    assert found == {"f!x.9", "q@1~z", "ab;", "long-string_of/letters+1"}
    covered = secrets.with_features(spark.createDataFrame([("newhouse12", "", ""), ("xqz", "", "")], "value string, before string, after string"), [], ["house", "new"])
    assert [r.covered for r in covered.collect()] == [1.0, 0.0]


def test_expected_languages_equal_those_of_all_labellings():
    chance, n, length = np.random.default_rng(2), 3, 5
    emissions, transitions = chance.random((1, length, n)) + 0.1, chance.random((n, n)) + 0.1
    words, switches, total = np.zeros((length, n)), np.zeros((n, n)), 0.0
    for labels in itertools.product(range(n), repeat=length):
        weight = np.prod([emissions[0, t, k] for t, k in enumerate(labels)]) * np.prod([transitions[a, b] for a, b in itertools.pairwise(labels)])
        weight *= transitions[:, labels[0]].sum()  # any language may stand before the first word
        total += weight
        for t, k in enumerate(labels):
            words[t, k] += weight
        for pair in itertools.pairwise(labels):
            switches[pair] += weight
    flat = np.full((1, n), 1 / n)
    assert np.allclose(language_id.expected_switches(flat, flat, emissions, transitions), switches / total)
    assert np.allclose(language_id.word_probabilities(emissions[0], np.array([0, length]), transitions), words / total)


def test_mix_keeps_columns_and_takes_held_sources_whole(spark):
    # Source b is held at three times its size; a document without words follows it.
    rows = [(i, "w " * 50, "a", i * 2, "x") for i in range(400)] + [(1000 + i, "w " * 5 if i else "", "b", i, "y") for i in range(11)]
    documents = spark.createDataFrame(rows, f"{TEXTS}, source string, weight int, target string")
    weights = spark.createDataFrame([("a", 1), ("b", 9)], "source string, weight int")
    taken = Counter(tuple(row) for row in mixing.mix(documents, weights).collect())
    assert set(taken) <= set(rows)
    assert {taken[row] for row in rows if row[2] == "b"} == {3}
    words = sum(n * 50 for row, n in taken.items() if row[2] == "a")
    assert abs(words - (400 * 50 + 50 - 150)) <= 50


def test_empty_tables(spark):
    empty = spark.createDataFrame([], f"{TEXTS}, source string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    assert bpe.encode(empty, path).count() == 0
    assert exact_dedup.drop_duplicates(empty).count() == 0
    assert near_dedup.drop_near_duplicates(empty).count() == 0
    assert quality_rules.keep_good(empty).count() == 0
    assert mixing.mix(empty, mixing.repeating_weights(empty)).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert language_id.predict(empty, language_id.train(empty)).count() == 0
    assert pitman_yor.score(empty, pitman_yor.PitmanYorModel(empty)).count() == 0
    no_labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality_classifier.score(empty, quality_classifier.train(empty, no_labels)).count() == 0
