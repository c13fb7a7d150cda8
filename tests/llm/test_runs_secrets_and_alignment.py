"""Periodic runs, secrets and token alignment, against plain Python versions. All texts,
and the credentials in them, are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm import periodic_runs, secret_scan, token_alignment
from costlens.llm.word_tokens import tokenizer_folder


def _all_runs(words: list, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """Every run by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        equal = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        i = 0
        while i < len(words):
            j = i
            while equal[j]:
                j += 1
            if j > i and j + q - i >= max(least, exponent * q):
                found.setdefault((i, j + q), q)  # a smaller period came first
            i = j + 1
    return sorted(((i, j - i, q) for (i, j), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 30))]
        words += words[-rng.randint(1, 5) :] * rng.randint(0, 7)
        for exponent, least in ((4, 6), (2, 2)):
            assert periodic_runs.runs(np.array([*words, 99]), exponent, least) == _all_runs(words, exponent, least)


def test_a_long_run_is_found_in_one_piece():
    words = np.append(np.tile(np.arange(1, 8), 30_000), 99)
    assert periodic_runs.runs(words, 4, 6) == [(0, 210_000, 7)]


def test_texts_of_a_batch_are_kept_apart_and_collapsed(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 40)
    texts = [None, "", " \n ", "a a a", "b " * 9, "x y " * 6, "one two\tthree \x0b" * 5 + "one two four", "a a a a a a", "a a a a a a b b b b b b"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1).select("i", periodic_runs.find_runs("text").alias("f")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.i] or "")
        want = _all_runs(words, 4, 6)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.f.runs] == want
        assert r.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def _entropy(text: str, window: int) -> float:
    parts = [Counter(text[i : i + window]) for i in range(len(text) - window + 1)]
    return max(-sum(c / window * math.log2(c / window) for c in p.values()) for p in parts)


def test_entropy_is_that_of_the_most_random_window(spark):
    rng = random.Random(2)
    values = ["".join(rng.choice(secret_scan.ALPHABET[: rng.choice([1, 4, 67])]) for _ in range(n)) for n in (20, 21, 40, 90)] * 3
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.highest_entropy(F.col("v")).alias("bits"))
    for r in df.collect():
        assert r.bits == pytest.approx(_entropy(r.v, 20), abs=1e-9)


def test_secrets_are_where_plain_patterns_find_them(spark):
    key, digest, loose = "AKIA" + "Q7" * 8, "0123abcd" * 4, "q7Zt9LxV2mBn4KcR8wYp3Hd"
    texts = [
        None, "", "the password is lost", "é漢🙂 password = 'hunter2hunter2' and", "token: secret: abcdefghijk", "API_KEY=abcdefgh;apikey: short",
        f"{key} {key}", "AKIASHORT", f"x{digest}y {digest.upper()}", f"a {loose} b", "Donaudampfschifffahrtsgesellschaft " + "-" * 60,
        "123e4567-e89b-12d3-a456-426614174000", f"sha256-{loose}{loose}", "token = \"" + digest + "\"\n" + "secret=12345678 " * 700,
    ]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", secret_scan.find_secrets("text").alias("found")).collect()
    random_ones = {}
    for r in rows:
        text = texts[r.i] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = [f.kind for f in secret_scan.FORMS]
        assert [(s.start, kinds.index(s.kind), s.end) for s in r.found if s.kind in kinds] == sorted(want)
        random_ones[r.i] = [text[s.start : s.end] for s in r.found if s.kind == secret_scan.ENTROPY]
    assert {i: x for i, x in random_ones.items() if x} == {9: [loose]}


@pytest.fixture(scope="module")
def vocabularies():
    return tuple(os.path.join(tokenizer_folder(), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _aligned(text: str, first, second, aligner) -> tuple[list, list, str, list] | None:
    """Both tokenizations of a whole text, met byte by byte."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    owner_a = [i for i, t in enumerate(a) for _ in aligner.first_bytes[t]]
    owner_b = [i for i, t in enumerate(b) for _ in aligner.second_bytes[t]]
    if not text or b"".join(aligner.first_bytes[t] for t in a) != (" " + text).encode() or b"".join(aligner.second_bytes[t] for t in b) != (" " + text).encode():
        return None
    groups, low = [], 0
    for at in range(1, len(owner_a) + 1):
        if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            sides = ([str(ids[i]) for i in sorted(set(owner[low:at]))] for ids, owner in ((a, owner_a), (b, owner_b)))
            groups.append("|".join(map(",".join, sides)))
            low = at
    return a, b, ";".join(groups), [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]


def test_alignment_equals_whole_texts_met_byte_by_byte(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_OF_A_PART", 200)
    rng = random.Random(4)
    texts = [None, "", " ", "  two  spaces \n x ", "l'été naïve 漢字 🙂 don't", "<|endoftext|> <s> </s>", "a sign ▁ for spaces", "x\ty\r\n", "same", "same"]
    texts += ["".join(rng.choice("ab the Ünß漢🙂é '\n\t　​._") for _ in range(rng.randint(1, 40))) for _ in range(150)]
    aligner = token_alignment.Aligner(*vocabularies)
    first, second = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    want = [_aligned(t or "", first, second, aligner) for t in texts]
    documents = Counter(link for w in want if w for link in set(w[3]))
    highest: dict[int, int] = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    rows = token_alignment.count_links(token_alignment.align_tokens(df, *vocabularies), token_alignment.vocabulary_sizes(*vocabularies)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        a, b, groups, links = want[r.doc_id] or ([], [], "", [])
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a), len(b), groups, len(links))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links))


def test_frequent_words_are_aligned_once(vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_WORDS", 20)
    aligner, aligned = token_alignment.Aligner(*vocabularies), Counter()
    align = aligner._align
    monkeypatch.setattr(aligner, "_align", lambda lists, *found: aligned.update(w for words in lists for w in words) or align(lists, *found))
    for i in range(30):
        words = ["often", "a▁sign", *(f"rare{i}x{j}" for j in range(10))]
        aligner.learn(words)
        n_a, *_, groups, links = (c.to_pylist() for c in aligner.texts([["often", words[-1]], words[:2]]))
        one = _aligned(f"often {words[-1]}", aligner.first, aligner.second, aligner)
        assert (n_a, groups) == ([len(one[0]), 0], [one[2], ""]) and len(links[0]) == len(one[3]) * aligner.link_type.itemsize
    assert aligned["often"] == 1 and len(aligner.known) <= 60


def test_empty_tables_give_empty_results(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(periodic_runs.find_runs("text"), secret_scan.find_secrets("text")).count() == 0
    assert token_alignment.count_links(token_alignment.align_tokens(none, *vocabularies), (10, 10)).count() == 0
