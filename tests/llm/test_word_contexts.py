"""The language model learns what follows every word, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import pitman_yor

TEXTS = "doc_id bigint, text string"


@pytest.mark.parametrize("part_tokens", [pitman_yor.PART_TOKENS, 100])
def test_every_word_predicts_the_next(spark, part_tokens):
    training = spark.createDataFrame([(i, f"first{i % 40} second{i % 40}") for i in range(400)], TEXTS)
    model = pitman_yor.PitmanYorModel(training, part_tokens)
    seen = [(i, f"first{i} second{i}") for i in range(40)]
    mixed = [(100 + i, f"first{i} second{(i + 1) % 40}") for i in range(40)]
    scores = {r.doc_id: r.score for r in pitman_yor.score(spark.createDataFrame(seen + mixed, TEXTS), model).collect()}
    assert all(scores[i] > scores[100 + i] + 1 for i in range(40))
    # In each restaurant, the chances of all words and of an unseen one add up to one.
    assert (model.tokens, model.vocabulary) == (1200, 81)
    parts, find = model.parts.toArrow(), model.lookup()
    rows = {parts.column("part")[i].as_py(): parts.slice(i, 1) for i in range(len(parts))}
    words = np.unique(np.concatenate([pitman_yor._flat(row, "word") for row in rows.values()])).view(np.uint64)
    assert len(words) == 81
    words = np.append(words, np.uint64(12345))
    for place in pitman_yor.restaurant(words[::7]):
        places = np.full(len(words), place)
        to = model.part(words, places)
        total = sum(find(rows.get(part), words[to == part], places[to == part])[1].sum() for part in np.unique(to))
        assert total == pytest.approx(1, abs=1e-5)


def test_seating_equals_one_by_one_draws():
    """Average tables of one dish are those of customers who sit down one after another."""
    customers, weight, discount = 12, 1.5, 0.4
    random = np.random.default_rng(1)
    drawn = pitman_yor.seat(np.full(20000, customers), np.full(20000, weight), discount, random).mean()
    # The exact distribution of the number of tables, customer by customer.
    chances = np.zeros(customers + 2)
    chances[1] = 1.0
    for seated in range(1, customers):
        tables = np.arange(len(chances))
        opens = weight / (weight + seated - discount * tables)
        chances = chances * (1 - opens) + np.roll(chances * opens, 1)
    assert drawn == pytest.approx((chances * np.arange(len(chances))).sum(), rel=0.02)
