"""Near-duplicate documents by an n-gram Jaccard join.

Documents and the five-word shingles they contain form a sparse incidence matrix;
its product with itself counts the shingles that two documents share. Only blocks
of the product that can hold a link are computed:

1. Documents with equal shingle sets are one row of the matrix.
2. Shingles are ordered from rare to frequent. Two documents alike enough to link
   share one of their first few, so only those columns are multiplied, and a common
   passage hardly takes part. A pair goes on only if what is left of both documents
   after the shared shingle can still reach the overlap that their sizes require.
3. Each column first meets only its foremost document. Documents linked by that are
   joined, and then only pairs between separate groups are left to count. A group of
   thousands of near copies so costs about one pair a document.
4. Each document's shingles are counted in blocks, more of them for longer documents.
   The smaller counts of two documents add up to the most that they can share; pairs
   for which this is below what their sizes require go, and the others are counted
   over whole shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.components import connected_components
from costlens.sources.tables import scratch, stored

SHINGLE = 5
BUCKETS = 1 << 16
BLOCKS, IN_BLOCK = 256, 4  # the fewest blocks, and how many shingles a block has at most on average
FULL = 255  # stands for that many shingles in a block, or more
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z lower-cased. A text
    of fewer than five words has its whole sequence; one without words has none."""
    words = [(t or "").encode(errors="replace").lower().split() for t in texts]
    flat = pd.util.hash_array(np.array([w for ws in words for w in ws], dtype=object), categorize=False).astype(np.uint64)
    at = 0
    for ws in words:
        h, at = flat[at : at + len(ws)], at + len(ws)
        width = min(SHINGLE, len(h))
        if not width:
            yield h
            continue
        runs = len(h) - width + 1
        mixed = sum((h[i : i + runs] * _FACTORS[i] for i in range(width)), start=np.full(runs, width, np.uint64) * _FACTORS[-1])
        yield np.unique((mixed ^ (mixed >> np.uint64(29))) * _FACTORS[0])


def block_counts(shingles: np.ndarray) -> bytes:
    """How many of the hashes lie in each of equal ranges of hashes, a byte for each.
    The number of ranges is a power of two."""
    bits = (max(BLOCKS, -(-len(shingles) // IN_BLOCK)) - 1).bit_length()
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int | None:
    """The most hashes that two sets can share, from their block counts; None if a full block hides it."""
    counts = [np.frombuffer(x, np.uint8) for x in (a, b)]
    if any(x.max() == FULL for x in counts):
        return None
    blocks = min(map(len, counts))
    return int(np.minimum(*(x.reshape(blocks, -1).sum(axis=1, dtype=np.int64) for x in counts)).sum())


Batches = Iterable[pa.RecordBatch]


def _sets(batches: Batches) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, len(batch), 50):
            part = batch.slice(at, 50)
            yield part["doc_id"], list(shingle_sets(part["text"].to_pylist()))


def _count_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, sets in _sets(batches):
        counts += np.bincount((np.concatenate(sets) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall in each of 65,536 hash buckets; 0 for
    buckets about as full as most. A fixed size, whatever the corpus."""
    rows = documents.select("doc_id", "text").mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return np.where(counts > counts.mean() + 6 * np.sqrt(counts.mean()), counts, 0)


def _first_columns(frequencies: np.ndarray, percent: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            first = []
            for s in sets:
                order = np.lexsort((s, frequencies[(s % np.uint64(BUCKETS)).astype(np.int64)]))
                first.append(s[order[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64) if len(s) else s.view(np.int64))
            blocks = [block_counts(s) for s in sets]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(blocks, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(first))],
                ["doc_id", "n_shingles", "digest", "blocks", "first"],
            )
    return run


def _whole_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])


def _overlap(a: str, b: str) -> Column:
    """How many hashes two columns of packed shingle sets share."""
    @F.pandas_udf("long")
    def count(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = (np.frombuffer(x, np.uint64) for pair in zip(left, right) for x in pair)
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(sets, sets)], dtype="int64")

    return count(a, b)


def _most(a: str, b: str) -> Column:
    """:func:`most_shared` of two columns."""
    @F.pandas_udf("long")
    def bound(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(list(map(most_shared, left, right)), dtype="Int64")

    return bound(a, b)


def _required(percent: int) -> Column:
    """The overlap that documents of ``a_n`` and ``b_n`` shingles need to link."""
    return F.ceil((F.col("a_n") + F.col("b_n")) * percent / (100 + percent) - 1e-9)


def _as(df: DataFrame, end: str, *names: str) -> DataFrame:
    return df.select("token", *[F.col(x).alias(f"{end}_{x}" if x != "doc" else end) for x in ("doc", "n", "pos", *names)])


def _linked(pairs: DataFrame, rows: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, a_n, b_n) that link, by bounded and then whole overlaps."""
    blocks = lambda end: rows.select(F.col("doc").alias(end), F.col("blocks").alias(f"{end}_blocks"))
    bounded = pairs.join(blocks("a"), "a").join(blocks("b"), "b").withColumn("most", _most("a_blocks", "b_blocks"))
    with scratch() as kept:
        bounded = kept(bounded.where(F.col("most").isNull() | (F.col("most") >= _required(percent))).select("a", "b", "a_n", "b_n"), "shingle-pairs")
        # Stored, so that Spark knows their size and moves texts only if the ids are too many to broadcast.
        ids = kept(bounded.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-ids")
        # The sets are made twice rather than stored: they are larger than their texts.
        sets = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(_whole_sets, "doc_id long, shingles binary")
        whole = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"{end}_set"))
        return stored(
            bounded.join(whole("a"), "a").join(whole("b"), "b").withColumn("both", _overlap("a_set", "b_set"))
            .where(F.col("both") * 100 >= (F.col("a_n") + F.col("b_n") - F.col("both")) * percent).select("a", "b"),
            "shingle-links",
        )


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents link if the shingles they share are at least ``percent`` of the
    shingles that either has. ``component_id`` is the smallest doc_id that links
    lead to. The links themselves are not returned: pairs within a group that is
    already joined are not all counted. A NULL or blank text has no shingles and
    stands alone. Keys are expected to be unique; other columns are ignored.
    """
    with scratch() as kept:
        return stored(_groups(documents, percent, kept), "near-duplicates")


def _groups(documents: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    table = documents.select("doc_id", "text").mapInArrow(
        _first_columns(shingle_frequencies(documents), percent), "doc_id long, n_shingles long, digest binary, blocks binary, first array<long>"
    )
    rows = stored(
        table.where("digest is not null").groupBy("digest").agg(
            F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("blocks").alias("blocks"), F.first("first").alias("first")
        ), "shingle-classes",
    )
    classes = rows.select("digest", "doc")

    # Documents in one band are within the size ratio that a link allows.
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)))
    column = Window.partitionBy("token")
    foremost = Window.partitionBy("token", "band").orderBy("pos", "doc")
    lead = F.first(F.struct("doc", "n", "pos")).over(foremost)
    columns = rows.select("doc", "n", F.posexplode("first").alias("pos", "token"))
    columns = columns.withColumn("size", F.count("*").over(column)).where("size > 1").withColumn("band", band).withColumn("lead", lead)
    columns = stored(columns.drop("size", "band"), "shingle-columns")

    fits = (F.col("a_pos") <= F.col("a_n") - _required(percent)) & (F.col("b_pos") <= F.col("b_n") - _required(percent))
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
               F.when(F.col("a") < F.col("b"), F.col("a_n")).otherwise(F.col("b_n")).alias("a_n"),
               F.when(F.col("a") < F.col("b"), F.col("b_n")).otherwise(F.col("a_n")).alias("b_n")]
    to_lead = columns.select(
        F.col("doc").alias("a"), F.col("n").alias("a_n"), F.col("pos").alias("a_pos"),
        F.col("lead.doc").alias("b"), F.col("lead.n").alias("b_n"), F.col("lead.pos").alias("b_pos"),
    ).where("a <> b").where(fits).select(*ordered).distinct()
    links = _linked(to_lead, rows, documents, percent)

    grouped = columns.drop("lead").join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "doc")).drop("component")
    # Documents of a shingle's largest group meet only those of its other groups.
    sizes = grouped.groupBy("token", "group").agg(F.count("*").alias("size"))
    main = sizes.groupBy("token").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups"))
    grouped = stored(grouped.join(main.where("groups > 1").select("token", "main"), "token"), "shingle-groups")
    between = (
        _as(grouped.where("group <> main"), "a", "group").join(_as(grouped, "b", "group"), "token")
        .where("a_group <> b_group").where(fits).select(*ordered).distinct()
    )
    links = links.unionByName(_linked(between, rows, documents, percent))

    found = connected_components(links).withColumnRenamed("node", "doc")
    return (
        table.select("doc_id", "n_shingles", "digest").join(classes.join(found, "doc", "left"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc", "doc_id").alias("component_id"))
    )
