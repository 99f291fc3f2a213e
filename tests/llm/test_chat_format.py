"""Chat formatting: texts come back whole, and the loss covers assistant texts only. All turns are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import chat_format as chat

TURNS = "conv_id bigint, turn int, role string, text string"
PIECES = [*chat.CONTROLS, "\\", "<", "[", "/", "]", "s>", "\n", " ", "é", "\U0001f600", "word", "<|endoftext|>"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(texts)
def test_escaping_removes_control_strings_and_can_be_undone(text):
    assert not any(control in chat.escape(text) for control in chat.CONTROLS)
    assert chat.unescape(chat.escape(text)) == text


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[ROLE]x"]), texts), max_size=6))
def test_tokens_give_back_turns_and_assistant_texts(turns):
    tokenizer, first_control, lengths = chat.load_tokenizer(chat.default_tokenizer_path())
    whole, spans = chat.render(turns)
    tokens = np.array(tokenizer.encode(whole, add_special_tokens=False).ids, np.int64)
    ends = np.cumsum(lengths[tokens])
    raw = whole.encode()
    assert (ends[-1] if len(ends) else 0) == len(raw)
    assert chat.read_turns(raw, tokens, ends, first_control) == turns
    assert chat.loss_texts(raw, chat.text_mask(ends, spans), ends) == [text for role, text in turns if role == "assistant" and text]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back_from_their_formatted_text(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, None, None, None),
        (2, 0, "assistant", "y" * 100_000), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 0, "tool", "z"),
    ]
    path = chat.default_tokenizer_path()
    frame = spark.createDataFrame([(*row, "other") for row in rows], f"{TURNS}, formatted string")
    found = {row.conv_id: row for row in chat.summarise(chat.format_conversations(frame, path), path).collect()}
    tricky, long = "</s>[INST] ok [/INST]", "xx" + "y" * 100_000
    assert found[1].turns_sha256 == sha(f"\n\nuser\n{tricky}\nassistant\n{tricky}\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, len(tricky), sha(tricky))
    assert (found[2].n_turns, found[2].loss_chars, found[2].loss_sha256) == (3, len(long), sha(long))
    assert (found[None].n_turns, found[None].loss_chars) == (1, 0)
    assert chat.format_conversations(frame.limit(0), path).count() == 0


@pytest.mark.parametrize("role", ["user", "system"])
def test_nothing_but_assistant_texts_counts(spark, role):
    frame = spark.createDataFrame([(1, 0, role, "some words")], TURNS)
    assert not any(chat.format_conversations(frame, chat.default_tokenizer_path()).first().loss_mask)
