"""Conversations as training windows of a token budget.

A turn reads ``<s>role``, a line feed, its text and ``</s>``. A running sum of turn
tokens decides where windows end, always between turns. Each later window begins
with the system turn and as much recent history as its allowance holds; those
repeated turns carry no loss. Every assistant text is a target exactly once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from costlens.llm.word_tokens import SPLIT, read_ranks, tokenizer_folder

#: Strings that this template or a common one reads as control, and any backslashes put into them.
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_RAW = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left."""
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def token_counter(vocabulary: str) -> Callable[[str], int]:
    """How many tokens a text has in a vocabulary, given as its file of ranks."""
    encoding = tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("first_turn", pa.int64()), ("n_repeated", pa.int64()),
    ("n_tokens", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.list_(pa.int64()))),
])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about so many characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size >= chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _windows(turns: Iterable[tuple], count: Callable[[str], int], budget: int, history: int) -> Iterator[tuple]:
    """Windows of sorted turns. Holds one window and its history, never a whole conversation."""
    conv, number, index = None, 0, 0
    system: list[tuple] = []
    held: list[tuple] = []  # turns of the window: formatted text, loss start, loss end, tokens
    repeated = 0

    def window() -> tuple:
        at, loss = 0, []
        for i, (text, start, end, _) in enumerate(held):
            if i >= repeated and end > start:
                loss.append([at + start, at + end])
            at += len(text)
        return conv, number, index - len(held) + repeated, repeated, sum(t[3] for t in held), "".join(t[0] for t in held), loss

    for conv_id, _, role, text in turns:
        role, text = role or "", text or ""
        head, body = f"<s>{_role(role)}\n", escape(text)
        tokens = count(head[3:] + body) + 2  # the marks <s> and </s> are a token each
        turn = (f"{head}{body}</s>", len(head), len(head) + len(body) * (role == "assistant"), tokens)
        if conv_id != conv:
            if held:
                yield window()
            conv, number, index, held, repeated = conv_id, 0, 0, [], 0
            system = [turn] if role == "system" else []
        elif len(held) > repeated and index > len(system) and sum(t[3] for t in held) + turn[3] > budget:
            yield window()
            again = system if sum(t[3] for t in system) + turn[3] <= budget else []
            room = min(history, budget - turn[3] - sum(t[3] for t in again))
            recent = held[len(system) if held[: len(system)] == system else 0 :]
            while recent and sum(t[3] for t in recent) > room:
                recent = recent[1:]
            number, held = number + 1, [*again, *recent]
            repeated = len(held)
        held.append(turn)
        index += 1
    if held:
        yield window()


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256, vocabulary: str | None = None) -> DataFrame:
    """One row for each window of each conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts
    are empty, NULL turns come first, and turns of equal number are ordered by role
    and text. Tokens are those of ``vocabulary``, a file of ranks; by default
    ``byte_bpe_50k.tiktoken`` in the tokenizer folder.

    A window has at most ``budget`` tokens, with two exceptions, as turns stay whole: a
    single turn that has more, and a system turn with the first turn after it, which are
    never parted. A later turn that doesn't fit beside the system turn goes without it.

    Returns ``conv_id``, ``window``, ``first_turn`` (the index
    of its first new turn), ``n_repeated`` (turns repeated at its start), ``n_tokens``,
    ``text`` and ``loss``, the character ranges that are training targets.
    """
    vocabulary = vocabulary or os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken")
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        lambda batches: _batches(_windows(_rows(batches), token_counter(vocabulary), budget, history), _WINDOW),
        "conv_id long, window long, first_turn long, n_repeated long, n_tokens long, text string, loss array<array<long>>",
    )


def read_window(text: str, n_repeated: int, loss: list[list[int]]) -> tuple[list[tuple[str, str]], list[str]]:
    """The new turns of a window as (role, text), and its target texts."""
    turns = [(_read_role(role), unescape(body)) for role, body in _TURN.findall(text)]
    return turns[n_repeated:], [unescape(text[a:b]) for a, b in loss]


_DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64()),
])


def _digests(rows: Iterable[tuple]) -> Iterator[tuple]:
    conv, state = None, None

    def result() -> tuple:
        turns, loss, n_turns, loss_chars, chars, windows = state
        return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, windows

    for conv_id, _, _, n_repeated, _, text, loss in rows:
        if conv_id != conv:
            if state:
                yield result()
            conv, state = conv_id, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0]
        turns, targets = read_window(text, n_repeated, loss)
        for role, body in turns:
            state[0].update(f"{role}\n{body}\n".encode())
        for target in targets:
            state[1].update(target.encode())
        for i, more in enumerate((len(turns), sum(map(len, targets)), len(text), 1), 2):
            state[i] += more
    if state:
        yield result()


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read windows back, as ``format_conversations`` returns them, and sum up each
    conversation: its turns, its training targets and their SHA-256 digests. Equal
    digests before and after show that formatting lost and repeated nothing."""
    return windows.mapInArrow(
        lambda batches: _batches(_digests(_rows(batches)), _DIGEST),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )
