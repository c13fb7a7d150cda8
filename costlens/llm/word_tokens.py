"""Byte-level BPE vocabularies and a per-word cache of token ids.

Vocabulary files hold one token a line: its bytes in base64, a space, its rank,
which is also its id. They are read from a folder that every worker has.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import regex

#: How a text is split before merging; no merge crosses a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two words.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
#: A space that lies beside other white space or at an end, where texts can't be cut.
WIDE_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")


def stretches(text: str) -> list[str]:
    """A text cut at every single space between two words, without those spaces."""
    return BETWEEN_WORDS.split(text) if WIDE_SPACE.search(text) else text.split(" ")


class Splitter:
    """Splits many texts as ``SPLIT`` does, by the kinds of neighbouring characters."""

    SPACE, LETTER, NUMBER, OTHER = range(4)

    def __init__(self):
        every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
        self.kinds = np.full(len(every), self.OTHER, np.uint8)
        for kind, pattern in ((self.SPACE, r"\s+"), (self.LETTER, r"\p{L}+"), (self.NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, every):
                self.kinds[run.start() : run.end()] = kind

    def begins(self, text: str, firsts: np.ndarray) -> np.ndarray:
        """Whether a match begins at each character of joined texts; ``firsts`` has the
        place of each text's first character."""
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[chars]
        first = np.zeros(len(chars) + 3, bool)
        first[firsts] = first[len(chars) :] = True
        begins = first.copy()
        begins[1 : len(chars)] |= kinds[1:] != kinds[:-1]
        # The last white space before other characters is apart from the white space before it,
        # and if it is a plain space, these characters belong to it.
        last = np.flatnonzero((kinds[:-1] == self.SPACE) & (kinds[1:] != self.SPACE) & ~first[1 : len(chars)])
        begins[last] = True
        begins[last[chars[last] == ord(" ")] + 1] = False
        # 's, 't, 'm, 'd, 're, 've and 'll, where a match begins with them.
        marks = np.flatnonzero((chars == ord("'")) & begins[: len(chars)])
        for end in ("s", "t", "m", "d", "re", "ve", "ll"):
            at = marks
            for i, c in enumerate(end, 1):
                at = at[~first[at + i]]
                at = at[chars[at + i] == ord(c)]
            begins[at + 1] = False
            begins[at + len(end) + 1] = True
        return begins[: len(chars)]

    def findall(self, text: str) -> list[str]:
        """The matches of one text."""
        at = [*np.flatnonzero(self.begins(text, np.array([0]))).tolist(), len(text)]
        return [text[i:j] for i, j in zip(at, at[1:])]


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else what the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token by its bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Cache(dict):
    """Makes missing values with ``make``, and starts anew when ``most`` are in it."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class WordIds:
    """Encodes texts word by word, each distinct word once.

    ``encode`` gives a string's packed token ids. No match of the split pattern
    reaches over a single space between other characters, so words can be encoded
    apart; texts in which white space follows a space are encoded whole.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 600_000):
        self.encode, self.words = encode, Cache(self._word, most)

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise LookupError(word)
        return self.encode(" " + word)

    def __call__(self, text: str | None) -> bytes:
        """The packed ids of a text; none for NULL."""
        first, *rest = (text or "").split(" ")
        try:
            return self.encode(first) + b"".join(map(self.words.__getitem__, rest))
        except LookupError:
            return self.encode(text)
