"""Operators on whole tables, against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import gc
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from costlens.llm import curve_packing, ngram_model, shingle_join
from costlens.llm.components import connected_components
from costlens.llm.shingle_join import block_counts, most_shared
from costlens.llm.stratified_shards import interleave
from costlens.llm.url_rules import judge_urls
from costlens.llm.word_tokens import WordIds, tokenizer_folder


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    common = [f"c{i}" for i in range(60)]
    texts = [None, "", " \n", "one two", "One TWO", "one two three"]
    for base in range(6):
        words = [f"b{base}x{i}" for i in rng.integers(0, 400, 120)]
        texts.append(" ".join(words))
        for copy in range(12):
            edited = list(words)
            for at in rng.integers(0, 120, copy // 2):
                edited[at] = f"e{rng.integers(1e6)}"
            texts.append(" ".join(edited + common * (copy % 4 == 0)))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    n = range(len(texts))
    links = [(a, b) for a in n for b in n if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(n, links)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: r for r in shingle_join.near_duplicates(df).collect()}
    assert len(got) == len(texts) and len(set(want.values())) > 10
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_pair_model_is_a_distribution_and_counts_exactly(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(x)}" for x in rng.geometric(0.2, rng.integers(0, 30))) for _ in range(80)] + [None, "W1 w1\tw2"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = ngram_model.train(df)
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = Counter(w for t in tokens for w in t)
    assert model.size == len(counts) and model.tokens == sum(counts.values())
    every = np.array([*range(model.size), -1])
    for context in (0, model.size // 2, model.size, -1):
        total = 10 ** ngram_model.log_probabilities(model, every, np.full(len(every), context))
        assert total.sum() == pytest.approx(1)
    scored = ngram_model.score(spark.createDataFrame([(0, "w1 w2 unseen"), (1, None)], "doc_id long, text string"), model, ["doc_id"]).collect()
    base = lambda c: math.log10((c + 0.1) / (model.tokens + 0.1 * (model.size + 1)))
    assert [(r.n_tokens, r.n_known) for r in scored] == [(4, 3), (1, 1)]
    assert scored[0].base_score == pytest.approx(sum(base(c) for c in (counts["w1"], counts["w2"], 0, counts["\n"])))


def test_shards_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), 1) for i in range(1000)] + [(5, "big", 1)] * 3
    got = interleave(spark.createDataFrame(rows, "doc_id long, source string, shard int"), shards=7, rows_per_cell=100).collect()
    assert len(got) == len(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    big = Counter(r.shard for r in got if r.source == "big")
    assert max(big.values()) - min(big.values()) <= 3
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert interleave(empty).count() == 0


def test_urls_take_the_longest_rule(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"), ("a.com", "/x/y", "block")], "host string, path string, verdict string")
    want = {
        "http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "https://w.a.com/x/z#t": ("w.a.com", "/x/z", "w.a.com/x/", "allow"),
        "http://b.a.com/x/yes": ("b.a.com", "/x/yes", "a.com/x/y", "block"), "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://x.org/X/": ("x.org", "/X/", None, "allow"),
    }
    got = judge_urls(spark.createDataFrame([(u, "old") for u in want], "url string, rule string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == want


def test_url_rules_equal_trying_every_rule(spark):
    rng = np.random.default_rng(8)
    pick = lambda options, n: [str(x) for x in rng.choice(options, n)]
    host = lambda: ".".join(pick(["a", "b", "com", ""], rng.integers(1, 5)))
    path = lambda: "/" + "".join(pick(["x/", "y/", "x"], rng.integers(0, 3)))
    rules = sorted({(host(), path()): str(rng.choice(["allow", "block"])) for _ in range(40)}.items())
    deep = "a." * 60_000 + "b.com"  # a host of 60,002 labels
    asked = sorted({(host(), path()) for _ in range(300)} | {(deep, "/x/")})
    def plain(h, p):
        fit = [(len(a + b), verdict == "block", a + b, verdict) for (a, b), verdict in rules if ("." + h).endswith("." + a) and p.startswith(b)]
        return max(fit)[2:] if fit else (None, "allow")
    table = spark.createDataFrame([(a, b, verdict) for (a, b), verdict in rules] + [(None, "/", "block")], "host string, path string, verdict string")
    got = judge_urls(spark.createDataFrame([(f"http://{h}{p}",) for h, p in asked], "url string"), table).collect()
    assert {(r.host, r.path): (r.rule, r.verdict) for r in got} == {(h, p): plain(h, p) for h, p in asked}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcde")
    rows = [(1, a)] * 3 + [(None, b)] * 2 + [(3, a), (3, c), (9, d), (7, d), (None, e), (4, e)]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert left.columns == ["doc_id", "text"]
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, a), (None, b), (3, c), (7, d), (4, e)} and left.count() == 5


def test_documents_stay_in_place_when_duplicates_go(spark):
    """However many duplicates there are: here none are few enough for Spark to broadcast them by itself."""
    rows = [(i, " ".join(f"w{i % 50}-{j}" for j in range(20))) for i in range(100)]
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
        assert sorted(r.doc_id for r in left.collect()) == list(range(50))
        steps = left._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    moved = [step for step in steps if re.match(r"\(\d+\) (Broadcast)?Exchange", step.strip())]
    assert moved and not [step for step in moved if "document#" in step]


def test_bitmaps_leave_out_exactly_the_given_rows(spark):
    numbers = [*range(20), *range(32_760, 32_780), *range(65_530, 65_540), *range(1 << 33, (1 << 33) + 20)]
    others = np.random.default_rng(2).choice(numbers, 35, replace=False).tolist()
    frame = lambda some: spark.createDataFrame([(n,) for n in some], "row long")
    assert {r.row for r in corpus_pipeline._without(frame(numbers), frame(others)).collect()} == set(numbers) - set(others)


def test_pipeline_keeps_columns_and_one_of_each_group(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf0001)
        assert left.columns == docs.columns
    n = left.count()
    assert 0.5 * docs.count() < n < docs.count() and left.select("text").distinct().count() == n
    assert corpus_pipeline.STAGES[-1][1](spark, left, sf0001).select("doc_id").distinct().count() == n


def test_block_counts_never_hide_a_shared_shingle():
    """Sets of unlike sizes have unlike numbers of blocks; the bound stays above the true overlap, and near it."""
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 9000, dtype=np.uint64)
    for a, b in ((hashes[:8000], hashes[4000:]), (hashes[:1030], hashes[:1020]), (hashes[:1], hashes[1:2]), (hashes[:5000], hashes[:8999])):
        most = most_shared(block_counts(a), block_counts(b))
        assert len(np.intersect1d(a, b)) <= most <= min(len(a), len(b))
    assert most_shared(block_counts(hashes[:4500]), block_counts(hashes[4500:])) < 0.8 * 4500
    crowded = np.arange(300, dtype=np.uint64)  # all in one block, whose count is cut
    assert most_shared(block_counts(crowded), block_counts(crowded)) is None


def test_packing_leaves_no_word_cache_in_the_worker():
    path = os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken")
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two", None]})
    (packed,) = curve_packing._tokenize(path)([texts])
    gc.collect()
    assert len(packed) == 2 and not [x for x in gc.get_objects() if isinstance(x, WordIds) and "curve_packing" in x.encode.__module__]
