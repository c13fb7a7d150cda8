"""How two tokenizers cut the same text, and which of their tokens go together.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a
sentencepiece model, which puts a space before every text; the first reads the text with
that space too. Both report where tokens lie: as characters the one, as bytes of whole
characters the other. Those spans are the coarse cuts. A token that ends inside a
character is placed by the bytes that it decodes to.

Neither tokenizer joins characters over a space between two words, so each distinct word
is aligned once in a worker and looked up after that.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm.word_tokens import stretches
from costlens.sources.tables import stored

MOST_WORDS = 200_000  # a worker keeps up to twice as many aligned words
LINKS_OF_A_PART = 2_000_000
COLUMNS = ["n_a", "n_b", "n_groups", "groups", "links"]


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, and those from U+0100 on for the other bytes."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def link_type(sizes: tuple[int, int]) -> np.dtype:
    """The smallest number that holds a pair of ids from vocabularies of these sizes."""
    return np.dtype(np.uint32 if sizes[0] * sizes[1] <= 1 << 32 else np.uint64)


def vocabulary_sizes(byte_level: str, pieces: str) -> tuple[int, int]:
    """How many ids the two vocabularies have."""
    return Tokenizer.from_file(byte_level).get_vocab_size(), sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()


class Aligner:
    """Aligns the tokens of words and keeps the result of each."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on each core already
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are text
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet, vocabulary = byte_alphabet(), self.first.get_vocab()
        named = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.size = len(named)
        self.link_type = link_type((len(vocabulary), self.size))
        self.is_byte = np.array([self.second.is_byte(i) for i in range(self.size)])
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(alphabet.get(c, 0) for c in token)
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(named, self.is_byte)]
        self.first_sizes, self.second_sizes = (np.array([*map(len, x)]) for x in (self.first_bytes, self.second_bytes))
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(self.first_bytes), self.size)) for mark in ",|;"])
        self.apart = not any("▁" in p.lstrip("▁") for p in named)
        self.known: dict[str, int] = {}  # the row of each word in ``aligned``
        self.aligned = pa.RecordBatch.from_arrays([*map(pa.array, ([0], [0], [0], [""], [b""]))], COLUMNS)

    def words(self, text: str) -> list[str]:
        """Stretches of a text that can be tokenized one by one, without the space before each."""
        return stretches(text) if self.apart else [text]

    def learn(self, words: Iterable[str]) -> None:
        """Align the words not yet known. ``aligned`` has the number of first and second
        tokens, of groups, the groups and the links of each. Row 0 stands for words whose
        tokens don't give their bytes back."""
        words = set(words)
        if len(self.known) > 2 * MOST_WORDS:  # the words of these texts stay, and the latest others
            latest = [*self.known][-MOST_WORDS:]
            kept = {w: row for w in chain(words.intersection(self.known), latest) if (row := self.known[w])}
            self.aligned = self.aligned.take(pa.array([0, *kept.values()]))
            self.known = {w: i for i, w in enumerate(kept, 1)}
        new = [*words.difference(self.known)]
        found = [self.aligned]
        edged = [w for w in new if not w or w[0].isspace() or w[-1].isspace()] if self.apart else new
        inner = [*set(new).difference(edged)]
        lists = [inner[i : i + 64] for i in range(0, len(inner), 64)] + [[w] for w in edged]  # faster than word by word
        while lists:
            texts = [" ".join(x) for x in lists]
            first = self.first.encode_batch([" " + t for t in texts], add_special_tokens=False)
            first = [(x.ids, x.offsets) for x in first]
            second = [(x["ids"], x["offsets"]) for x in self.second.encode(texts, return_type="offset_mapping", num_threads=1)]
            whole, broken = [], []
            for text, x, a, b in zip(texts, lists, first, second):
                same = b"".join(map(self.first_bytes.__getitem__, a[0])) == b"".join(map(self.second_bytes.__getitem__, b[0])) == b" " + text.encode()
                (whole if same else broken).append((x, a, b))
            if whole:
                self.known |= zip(chain.from_iterable(x for x, _, _ in whole), count(sum(map(len, found))))
                found.append(self._align(*zip(*whole)))
            self.known.update((x[0], 0) for x, _, _ in broken if len(x) == 1)
            lists = [[w] for x, _, _ in broken if len(x) > 1 for w in x]
        self.aligned = pa.concat_batches(found)

    def _align(self, lists: Iterable[list[str]], first: Iterable[tuple], second: Iterable[tuple]) -> pa.RecordBatch:
        """Align lists of words as one text with a space before each word."""
        words = [*chain.from_iterable(lists)]
        text = "".join([" " + w for w in words]).encode()
        chars = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))  # where characters begin
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        begins = ends[np.cumsum([0, *map(len, lists)])[:-1]]  # the first character of each list

        def tokens(found: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Ids, and the first character and the one after the last of each token."""
            sizes = [len(ids) for ids, _ in found]
            spans = np.fromiter(chain.from_iterable(chain.from_iterable(s for _, s in found)), np.int64).reshape(-1, 2)
            return np.fromiter(chain.from_iterable(ids for ids, _ in found), np.int64), *(spans + np.repeat(begins, sizes)[:, None]).T

        a, start, stop = tokens(first)
        inside = np.append(start[1:] < stop[:-1], False)  # the next token begins in the same character
        a_ends = np.where(inside, np.cumsum(self.first_sizes[a]), chars[stop])
        b, _, stop = tokens(second)
        stop = np.minimum(stop + 1, len(chars) - 1)  # its spans leave out the space before a list
        b_ends = np.where(self.is_byte[b], np.cumsum(self.second_sizes[b]), chars[stop])

        # Every stretch between two cuts lies in one token of each kind.
        cuts = np.sort(np.append(a_ends, b_ends), kind="stable")
        twice = cuts[1:] == cuts[:-1]
        cuts, common = cuts[np.append(True, ~twice)], cuts[1:][twice]
        links = (a[np.searchsorted(a_ends, cuts)] * self.size + b[np.searchsorted(b_ends, cuts)]).astype(self.link_type)

        # Written by group, first tokens before second ones; what follows a token depends on the next one.
        group = np.append(np.searchsorted(common, a_ends) * 2, np.searchsorted(common, b_ends) * 2 + 1)
        order = np.argsort(group, kind="stable")
        group = group[order]
        mark = np.append(np.where(group[1:] == group[:-1], 0, 1 + group[:-1] % 2), 2)
        written = self.written.take(pa.array(np.append(a, b)[order] * 3 + mark))

        # How many of each lie before every word.
        n_a, n_b, n_groups, n_links = (np.searchsorted(x, chars[ends], side="right") for x in (a_ends, b_ends, common, cuts))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(n_a + n_b, pa.int32()), written), "")
        places = (n_links * self.link_type.itemsize).astype(np.int32)
        links = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(places), pa.py_buffer(links)])
        return pa.RecordBatch.from_arrays([*(pa.array(np.diff(n)) for n in (n_a, n_b, n_groups)), groups, links], COLUMNS)

    def texts(self, texts: list[list[str]]) -> list[pa.Array]:
        """The columns of ``aligned`` for whole texts, given as their words. Links are in order."""
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64)
        sizes = np.array([*map(len, texts)])
        owner = np.repeat(np.arange(len(texts)), sizes)
        broken = np.bincount(owner[rows == 0], minlength=len(texts)) > 0
        begins = np.cumsum([0, *np.where(broken, 0, sizes)])
        found = self.aligned.take(pa.array(rows[~broken[owner]]))
        sums = [pa.array(np.diff(np.append(0, np.cumsum(found[c]))[begins])) for c in COLUMNS[:3]]
        groups, links = (pc.binary_join(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), found[c]), nothing) for c, nothing in (("groups", ""), ("links", b"")))
        links = [np.sort(np.frombuffer(x, self.link_type)).tobytes() for x in links.to_pylist()]
        return [*sums, pc.ascii_rtrim(groups, ";"), pa.array(links, pa.binary())]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokenize every text with both tokenizers and cut it wherever tokens of both end.

    ``byte_level`` and ``pieces`` are vocabulary files that every worker can open. Reads
    ``doc_id`` and ``text``; other columns are left out, and repeated rows count apart.

    * ``n_a``, ``n_b``, ``n_groups``: tokens of the first and second kind, and groups.
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, a group between two semicolons.
    * ``links``: a pair of ids for every two tokens that share a byte, as packed numbers
      of :func:`link_type` in order: the first id times the size of the second vocabulary,
      plus the second.
    * ``part``: documents that a worker met one after another, with some LINKS_OF_A_PART links.

    NULL and empty texts have no tokens, nor have texts that either tokenizer does not
    give back byte by byte, such as those with the sign that stands for a space.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held, part = _aligner(byte_level, pieces), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = batch.slice(low, 500)
                texts = [aligner.words(t) if t else [] for t in rows["text"].to_pylist()]
                aligner.learn(chain.from_iterable(texts))
                *columns, links = aligner.texts(texts)
                parts = []
                for size in pc.binary_length(links).to_pylist():
                    parts.append(part)
                    held += size // aligner.link_type.itemsize
                    if held > LINKS_OF_A_PART:
                        held, part = 0, part + 1
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns, links, pa.array(parts)], ["doc_id", *COLUMNS, "part"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links binary, part long"
    )


def _unpacked(links: pa.ChunkedArray | pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All links of some documents, and where those of each document begin."""
    lists = links.to_pylist()
    return np.frombuffer(b"".join(lists), kind), np.cumsum([0, *map(len, lists)]) // kind.itemsize


def _pairs_of_parts(kind: np.dtype):
    """In how many documents of a part each pair of ids is linked."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
            for low, high in zip(cuts, [*cuts[1:], len(parts)]):
                links, begins = _unpacked(batch["links"].slice(low, high - low), kind)
                new = np.append(True, links[1:] != links[:-1])[: len(links)]
                new[begins[:-1][begins[:-1] < len(links)]] = True  # once for each document
                pairs, documents = np.unique(links[new], return_counts=True)
                columns = np.full(len(pairs), parts[low]), pairs.astype(np.int64), documents
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["part", "pair", "documents"])
    return run


def _sum_links(carried: list[str], kind: np.dtype):
    def run(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        links, begins = _unpacked(documents["links"], kind)
        links, order = links.astype(np.int64), np.argsort(pairs["pair"].to_numpy())
        at = order[np.searchsorted(pairs["pair"].to_numpy(), links, sorter=order)]
        sums = [np.diff(np.append(0, np.cumsum(pairs[c].to_numpy()[at]))[begins]) for c in ("documents", "best")]
        return pa.Table.from_arrays([*(documents[c] for c in carried), *map(pa.array, (np.diff(begins), sums[1], sums[0]))], [*carried, "n_links", "n_best", "count_sum"])
    return run


def count_links(aligned: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """Weigh the links of each document by how usual they are in all documents.

    Takes the result of :func:`align_tokens`, perhaps with other columns, and the sizes
    of both vocabularies. A pair of ids counts once for each document that links it.
    Replaces ``links`` and ``part`` by ``n_links``, ``n_best`` (links whose count is the
    highest that their first id has; all of those that tie) and ``count_sum``.

    Counts travel to the documents by part: each part asks for its own distinct pairs
    only, so a pair that all documents have is asked for once a part.
    """
    aligned = stored(aligned, "token-alignment")  # parts stay as they are from here on
    pairs = stored(aligned.select("part", "links").mapInArrow(_pairs_of_parts(link_type(sizes)), "part long, pair long, documents long"), "token-pairs")
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # At most one row for each id of the second vocabulary in a window.
    highest = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / sizes[1])))
    totals = totals.withColumn("best", (F.col("documents") == highest).cast("long"))
    wanted = pairs.select("part", "pair").distinct().join(totals, "pair")
    carried = [c for c in aligned.columns if c not in ("links", "part")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in carried)
    return aligned.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(
        _sum_links(carried, link_type(sizes)), f"{schema}, n_links long, n_best long, count_sum long"
    )
