"""An interpolated modified Kneser-Ney language model of words and word pairs.

Counting is spread by Spark, and the model is a folder of sorted arrays that every
worker maps into memory, so a worker holds only the pages that it touches:

- ``words-N``: word hashes in order. A word's id is its place in all parts together.
- ``counts-N``, ``unigrams-N``, ``backoffs-N``: by word id, the training count, the
  lower-order probability and the weight that a context leaves to it.
- ``pairs-N``, ``pair_counts-N``: pairs in order, as context id and word id in 64 bits.

Parts are cut by size, also within a very frequent context. All training text is
counted, so the model grows with it. Its folder must be one that workers can open as
files, such as a mount that the cluster shares.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import stored, workspace

END = b"\n"  # no word has white space
PART = 2_000_000  # entries of a part, about


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a repeated task replaces it whole."""
    path = os.path.join(folder, f"{name}.npy")
    with open(mine := f"{path}.{os.getpid()}", "wb") as file:
        np.save(file, values)
    os.replace(mine, path)


@dataclass(frozen=True)
class Model:
    """What is needed to read the arrays of ``folder``."""

    folder: str
    bits: int  # words are in parts by the first bits of their hash
    starts: tuple[int, ...]  # the first id of each part, and the number of words at last
    tokens: int  # training tokens
    bounds: tuple[int, ...] = ()  # the first pair of each part after the first
    word_discounts: tuple[float, ...] = ()
    pair_discounts: tuple[float, ...] = ()
    novel: float = 1.0  # what the lower order leaves to unseen words

    @property
    def size(self) -> int:
        return self.starts[-1]

    @cached_property
    def _open(self) -> dict[str, np.ndarray]:
        return {}

    def part(self, name: str, n: int) -> np.ndarray:
        key = f"{name}-{n}"
        if key not in self._open:
            path = os.path.join(self.folder, f"{key}.npy")
            self._open[key] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self._open[key]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Word ids, and -1 for words that training did not have."""
        out = np.full(len(hashes), -1, np.int64)
        for n, here in _by_part(hashes >> np.uint64(64 - self.bits)):
            part = self.part("words", n)
            at = np.searchsorted(part, hashes[here])
            hit = at < len(part)
            hit[hit] = part[at[hit]] == hashes[here][hit]
            out[here[hit]] = at[hit] + self.starts[n]
        return out

    def take(self, name: str, ids: np.ndarray, default: float) -> np.ndarray:
        """The values of ``name`` for word ids, ``default`` for -1."""
        out = np.full(len(ids), default, np.float64)
        known = np.flatnonzero(ids >= 0)
        parts = np.searchsorted(self.starts[:-1], ids[known], side="right") - 1
        for n, here in _by_part(parts):
            out[known[here]] = self.part(name, n)[ids[known[here]] - self.starts[n]]
        return out

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Training counts of pairs, which are in order."""
        out, cuts = np.zeros(len(pairs), np.int64), np.searchsorted(pairs, np.array(self.bounds, np.uint64))
        for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(pairs)])):
            if a < b:
                part = self.part("pairs", n)
                at = np.searchsorted(part, pairs[a:b])
                hit = at < len(part)
                hit[hit] = part[at[hit]] == pairs[a:b][hit]
                out[a:b][hit] = self.part("pair_counts", n)[at[hit]]
        return out


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    values, starts = np.unique(parts[order], return_index=True)
    yield from zip(map(int, values), np.split(order, starts[1:]))


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens of the texts, the hash of each code, and where texts begin.
    A text is its words with A-Z lower-cased, then one end."""
    lists = [[*(t or "").encode(errors="replace").lower().split(), END] for t in texts]
    codes, words = pd.factorize(np.array([w for x in lists for w in x], dtype=object))
    return codes, pd.util.hash_array(words, categorize=False).astype(np.uint64), np.cumsum([0, *map(len, lists)])[:-1]


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        codes, hashes, _ = _tokens(part["text"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(codes))], ["hash", "n"])


def _pairs(model: Model, codes: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word id and the context id of every token; each text begins in context ``size``."""
    ids = model.ids(hashes)[codes]
    contexts = np.roll(ids, 1)
    contexts[starts] = model.size
    return ids, contexts


def _pair_blocks(model: Model):
    """Sorted distinct pairs of a task with counts, cut at the bounds of the parts."""
    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = [0, *np.searchsorted(pairs, np.array(model.bounds, np.uint64)), len(pairs)]
        rows = [(n, pairs[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "pairs", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in _slices(batches):
            ids, contexts = _pairs(model, *_tokens(part["text"].to_pylist()))
            held.append((contexts.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64))
            if sum(map(len, held)) > 2 * PART:
                yield flush(held)
                held = []
        if held:
            yield flush(held)
    return run


def _merge_pairs(folder: str):
    """Store one part of the pairs, and tell what it adds to the statistics of each word."""
    def run(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([np.frombuffer(x, np.uint64) for x in blocks["pairs"]])
        counts = np.concatenate([np.frombuffer(x, "<u4") for x in blocks["counts"]]).astype(np.int64)
        order = np.argsort(pairs, kind="stable")
        pairs, first = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order], first)
        _save(folder, f"pairs-{key[0]}", pairs)
        _save(folder, f"pair_counts-{key[0]}", counts.astype(np.min_scalar_type(int(counts.max()))))
        contexts, at = np.unique(pairs >> np.uint64(32), return_inverse=True)
        words, before = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
        few = [np.bincount(at, weights=hit).astype(np.int64) for hit in (counts == 1, counts == 2, counts > 2)]
        none = np.zeros(len(words), np.int64)
        return pd.concat([
            pd.DataFrame({"id": contexts.astype(np.int64), "before": 0, "n1": few[0], "n2": few[1], "n3": few[2]}),
            pd.DataFrame({"id": words.astype(np.int64), "before": before, "n1": none, "n2": none, "n3": none}),
            pd.DataFrame({"id": [-1], "before": [(counts == 4).sum()], "n1": [(counts == 1).sum()], "n2": [(counts == 2).sum()], "n3": [(counts == 3).sum()]}),
        ])
    return run


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What to take from counts of 0, 1, 2 and 3 or more, from how many there are of each."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    wanted = [k - (k + 1) * y * b / a if a else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return (0.0, *(float(min(max(d, 0.1), k - 0.05)) for k, d in enumerate(wanted, 1)))


def _bounds(model: Model) -> tuple[int, ...]:
    """Pairs that cut all pairs into parts of about equal size. A context has as many
    pairs as it has tokens, and its words are spread evenly over the ids."""
    parts, done, cuts = max(1, model.tokens // PART), 0, []
    for n in range(len(model.starts) - 1):
        sums = np.cumsum(model.part("counts", n)) + done
        while len(cuts) < parts - 1 and len(sums) and (wanted := (len(cuts) + 1) * model.tokens // parts) <= sums[-1]:
            at = int(np.searchsorted(sums, wanted))
            share = 1 - (int(sums[at]) - wanted) / int(model.part("counts", n)[at])
            cuts.append((at + model.starts[n] << 32) | int(share * model.size))
        done = int(sums[-1]) if len(sums) else done
    return tuple(cuts)


def train(documents: DataFrame) -> Model:
    """Count all texts and store the model in a new folder under ``spark.checkpoint.dir``.

    Only ``text`` is read; NULL is an empty text. Without rows, every word is unseen.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "ngram-model").removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"workers can't map files in {folder}; spark.checkpoint.dir must be a mounted folder")
    os.makedirs(folder)
    texts = documents.select("text")
    words = stored(texts.mapInArrow(_count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "ngram-words")
    bits = max(3, (words.count() // PART).bit_length())
    words = words.withColumn("part", F.shiftrightunsigned("hash", 64 - bits))

    def save_words(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        hashes = part["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        _save(folder, f"words-{key[0]}", hashes[order])
        _save(folder, f"counts-{key[0]}", part["n"].to_numpy()[order])
        return pd.DataFrame({"part": [key[0]], "size": [len(part)], "tokens": [part["n"].sum()]})

    sizes = {r["part"]: r for r in words.groupBy("part").applyInPandas(save_words, "part long, size long, tokens long").collect()}  # a row a part
    starts = np.cumsum([0, *(sizes[n]["size"] if n in sizes else 0 for n in range(1 << bits))])
    model = Model(folder, bits, tuple(map(int, starts)), sum(r["tokens"] for r in sizes.values()))
    if not model.size:
        return model
    model = Model(folder, bits, model.starts, model.tokens, _bounds(model))

    blocks = texts.mapInArrow(_pair_blocks(model), "part long, pairs binary, counts binary")
    found = blocks.groupBy("part").applyInPandas(_merge_pairs(folder), "id long, before long, n1 long, n2 long, n3 long")
    found = stored(found.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("before", "n1", "n2", "n3")]), "ngram-statistics")
    many = found.where("id = -1").first()
    of = found.where("id >= 0").agg(F.sum("before").alias("all"), *[F.count_if(F.col("before") == k).alias(f"n{k}") for k in (1, 2, 3, 4)], F.count_if(F.col("before") > 2).alias("more")).first()
    low = _discounts(of["n1"], of["n2"], of["n3"], of["n4"])
    high = _discounts(many["n1"], many["n2"], many["n3"], many["before"])
    novel = (low[1] * of["n1"] + low[2] * of["n2"] + low[3] * of["more"]) / of["all"] / (model.size + 1)
    model = Model(folder, bits, model.starts, model.tokens, model.bounds, low, high, novel)
    texts_read = int(model.take("counts", model.ids(pd.util.hash_array(np.array([END], dtype=object), categorize=False).astype(np.uint64)), 0)[0])

    def save_statistics(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, n = rows.sort_values("id"), int(key[0])
        before = rows["before"].to_numpy()
        total = np.array(model.part("counts", n))
        total = np.append(total, texts_read)[: len(rows)]  # the last part also has the context that begins a text
        _save(folder, f"unigrams-{n}", (before - np.array(low)[np.minimum(before, 3)]) / of["all"] + novel)
        _save(folder, f"backoffs-{n}", sum(high[k] * rows[f"n{k}"].to_numpy() for k in (1, 2, 3)) / total)
        return pd.DataFrame({"part": [n]})

    last = max(n for n in range(1 << bits) if starts[n] < starts[n + 1])
    part = F.least(F.size(F.filter(F.lit([int(x) for x in starts[:-1]]), lambda x: x <= F.col("id"))) - 1, F.lit(last))
    found.where("id >= 0").groupBy(part.alias("part")).applyInPandas(save_statistics, "part long").collect()  # a row a part
    return Model(folder, bits, model.starts, model.tokens, model.bounds, low, high, novel)


def log_probabilities(model: Model, ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """log10 of each word's probability after its context. -1 is an unseen word, and
    ``size`` the beginning of a text."""
    lower = model.take("unigrams", ids, model.novel)
    if not model.size:
        return np.log10(lower)
    begins = contexts == model.size
    total = model.take("counts", np.where(begins, -1, contexts), 1)
    end = model.ids(pd.util.hash_array(np.array([END], dtype=object), categorize=False).astype(np.uint64))
    total[begins] = model.take("counts", end, 1)[0]
    seen = (ids >= 0) & (contexts >= 0)
    pairs, at = np.unique((contexts[seen].astype(np.uint64) << np.uint64(32)) | ids[seen].astype(np.uint64), return_inverse=True)
    counts = np.zeros(len(ids), np.int64)
    counts[seen] = model.pair_counts(pairs)[at]
    own = (counts - np.array(model.pair_discounts)[np.minimum(counts, 3)]) / total
    return np.log10(own + model.take("backoffs", contexts, 1.0) * lower)


def score(documents: DataFrame, model: Model, carry: list[str]) -> DataFrame:
    """The columns ``carry`` with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by single words with 0.1 added to each count) and ``score``, the
    model's log10 probability of the whole text. Perplexity is 10 ** (-score / n_tokens)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            codes, hashes, starts = _tokens(part["text"].to_pylist())
            ids, contexts = _pairs(model, codes, hashes, starts)
            counts = model.take("counts", model.ids(hashes), 0)[codes]
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.size + 1)))
            sums = [np.add.reduceat(x, starts) for x in (np.ones(len(ids), np.int64), (counts > 0).astype(np.int64), base, log_probabilities(model, ids, contexts))]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in carry), *map(pa.array, sums)], [*carry, "n_tokens", "n_known", "base_score", "score"])

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    return documents.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, f"{schema}, n_tokens long, n_known long, base_score double, score double")
