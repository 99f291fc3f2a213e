"""Conversations as training text, with a loss mask over what the assistant says.

A conversation is rendered to one string and encoded once. Its control strings
are single tokens of their own, so no token reaches over the edge of a turn's
text. The byte positions of tokens and texts are both sorted: a binary search
finds the text that each token lies in, and so whether it counts for the loss.

The template writes a user's text between ``[INST]`` and ``[/INST]``, an
assistant's between ``<s>`` and ``</s>``, and any other turn as
``[ROLE]`` role ``[TEXT]`` text ``[/ROLE]``. A control string inside a text gets a
backslash after its first character, and one more if it has some already;
taking one away restores the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
USER, ASSISTANT = "user", "assistant"
MARKS = {USER: ("[INST]", "[/INST]"), ASSISTANT: ("<s>", "</s>")}
ROLE, TEXT, END_ROLE = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROLS = ["[INST]", "[/INST]", "<s>", "</s>", ROLE, TEXT, END_ROLE]

_BODIES = r"(?:/?INST\]|/?ROLE\]|TEXT\]|/?s>)"
_PLAIN = re.compile(rf"([\[<])(\\*{_BODIES})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*{_BODIES})")


def escape(text: str) -> str:
    """``text`` without any control string in it."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation as one string, and where assistant texts lie in its UTF-8 bytes."""
    parts: list[str] = []
    spans, at = [], 0
    for role, text in turns:
        opening, closing = MARKS.get(role, (f"{ROLE}{escape(role)}{TEXT}", END_ROLE))
        text = escape(text)
        begin = at + len(opening.encode())
        end = begin + len(text.encode())
        at = end + len(closing)
        parts += (opening, text, closing)
        if role == ASSISTANT and text:
            spans.append((begin, end))
    return "".join(parts), spans


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer with the control strings as further tokens, the first one's id, and all tokens' lengths in bytes."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # the vocabulary's own special tokens are ordinary text here
    first = tokenizer.get_vocab_size()
    tokenizer.add_tokens([AddedToken(c, normalized=False, special=False) for c in CONTROLS])
    # In a byte-level vocabulary, each character of a token stands for one byte.
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)
    return tokenizer, first, lengths


def text_mask(token_ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted byte spans."""
    if not spans:
        return np.zeros(len(token_ends), bool)
    begins, ends = np.array(spans, np.int64).T
    # A token's last byte decides: no token reaches over the edge of a span.
    span = np.searchsorted(begins, token_ends - 1, "right") - 1
    return (span >= 0) & (token_ends <= ends[span])


def _turn_lists(conversations: DataFrame) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("conv_id", "turns.role", "turns.text")


_FORMATTED = "conv_id {}, formatted string, token_ids array<int>, loss_mask array<boolean>"


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every conversation rendered by the template, its token ids, and the tokens that count for the loss.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, null first, then by role and
    text; a null role or text is empty; repeated rows are repeated turns.
    Rows without ``conv_id`` form one conversation. ``loss_mask`` is true for the
    tokens of assistant texts, not for those of control strings.

    A conversation is a single row, so it must fit into one task's memory.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, _, lengths = load_tokenizer(tokenizer_path)
        for batch in batches:
            rendered, ids, masks = [], [], []
            for roles, texts in zip(batch["role"], batch["text"], strict=True):
                whole, spans = render(list(zip(roles.as_py(), texts.as_py(), strict=True)))
                tokens = np.array(tokenizer.encode(whole, add_special_tokens=False).ids, np.int32)
                rendered.append(whole)
                ids.append(tokens)
                masks.append(text_mask(np.cumsum(lengths[tokens]), spans))
            if rendered:
                columns = [batch["conv_id"], pa.array(rendered, pa.string()), _lists(ids, pa.int32()), _lists(masks, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "token_ids", "loss_mask"])

    lists = _turn_lists(conversations)
    return lists.mapInArrow(encode, _FORMATTED.format(lists.schema["conv_id"].dataType.simpleString()))


def read_turns(formatted: bytes, tokens: np.ndarray, token_ends: np.ndarray, first_control: int) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, found by its control tokens."""
    turns: list[tuple[str, str]] = []
    role, begin = "", 0
    for i in np.flatnonzero(tokens >= first_control):
        control = CONTROLS[tokens[i] - first_control]
        before = formatted[begin : token_ends[i] - len(control)]
        if control == TEXT:
            role = unescape(before.decode())
        elif control in ("[/INST]", "</s>", END_ROLE):
            turns.append((role, unescape(before.decode())))
        else:
            role = {"[INST]": USER, "<s>": ASSISTANT}.get(control, "")
        begin = token_ends[i]
    return turns


def loss_texts(formatted: bytes, mask: np.ndarray, token_ends: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each unbroken run of tokens, as they were before escaping."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    ends = np.concatenate([[0], token_ends])
    return [unescape(formatted[ends[a] : ends[b]].decode()) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def summarise(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations say when read back from their text, tokens and mask.

    ``n_turns`` and ``turns_sha256`` cover all turns, each as role, line end, text,
    line end; ``loss_chars`` and ``loss_sha256`` the text under the loss mask;
    ``formatted_chars`` is the length of the formatted text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first_control, lengths = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for text, ids, mask in zip(batch["formatted"], batch["token_ids"], batch["loss_mask"], strict=True):
                whole, tokens = text.as_py(), ids.values.to_numpy()
                raw, token_ends = whole.encode(), np.cumsum(lengths[tokens])
                turns = read_turns(raw, tokens, token_ends, first_control)
                loss = "".join(loss_texts(raw, mask.values.to_numpy(zero_copy_only=False), token_ends))
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(whole)))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def default_tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
