"""Operators on single texts, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm import byte_bpe, curve_packing, language_id, quality_divergence, winnowing
from costlens.llm.chat_windows import digest_windows, escape, format_conversations, token_counter, unescape
from costlens.llm.word_tokens import SPLIT, Splitter, read_ranks, tokenizer_folder

TEXTS = [
    None, "", " ", "a", "the end", "  two  spaces \n and\n\nlines \t", "l'été naïve 漢字 🙂 don't", "x" * 3000,
    "<|endoftext|> 12345 $$$!!", "a b  c", " lead", "trail ", "same same same same same same", "A-Z 0-9 ~",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_bpe_equals_the_library_and_decodes_to_the_text(spark, texts):
    path = os.path.join(tokenizer_folder(), "byte_bpe_multi_50k.tiktoken")
    want = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = texts.withColumn("ids", byte_bpe.encode("text", path)).withColumn("back", byte_bpe.decode("ids", path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == want.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_new_words_are_merged_side_by_side(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_WORDS", 300)
    ranks = read_ranks(os.path.join(tokenizer_folder(), "byte_bpe_multi_50k.tiktoken"))
    want = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, rng, steps = byte_bpe.Encoder(ranks), np.random.default_rng(3), []
    rank = encoder.merge._rank
    monkeypatch.setattr(encoder.merge, "_rank", lambda *pairs: steps.append(1) or rank(*pairs))
    for _ in range(4):
        texts = ["".join(rng.choice([*"aabtheing!!ß漢🙂.1 \n"], 25)) for _ in range(500)]
        before = len(steps)
        for text, ids in zip(texts, encoder(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == want.encode_ordinary(text)
        assert len(steps) - before <= 2 * max(len(m.encode()) for t in texts for m in encoder.split.findall(t))


def test_known_words_are_not_merged_again_beside_other_marks(monkeypatch):
    encoder, merged = byte_bpe.Encoder(read_ranks(os.path.join(tokenizer_folder(), "byte_bpe_multi_50k.tiktoken"))), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda strings: merged.extend(strings) or merge(strings))
    encoder(["a qwzx plorb"])
    assert b" plorb" in merged
    merged.clear()
    encoder(["a qwzx, plorb.\n", None, "a plorb!? qwzx's"])
    assert sorted(merged) == [b"\n", b"!?", b"'s", b",", b"."]


def test_texts_are_split_together_as_by_the_pattern():
    rng, splitter = np.random.default_rng(4), Splitter()
    texts = ["".join(rng.choice([*"''stmdrevlLS  \t\n\u3000\x85\xa0ß漢🙂1²!."], n)) for n in rng.integers(0, 15, 5000)]
    assert all(splitter.findall(t) == regex.findall(SPLIT, t) for t in texts)
    firsts = np.cumsum([0, *map(len, texts)])
    begins = splitter.begins("".join(texts), firsts)
    assert [begins[i:j].sum() for i, j in zip(firsts, firsts[1:])] == [len(regex.findall(SPLIT, t)) for t in texts]


def test_packed_ids_are_those_of_the_tokenizer_and_fill_sequences(spark, texts):
    folder = tokenizer_folder()
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want.encode_special_tokens = True
    pieces = curve_packing.pack_documents(texts, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*want.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1]) and own[0].doc_tokens == len(ids)
    at: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
    assert max(at.values()) <= 64


def test_hilbert_curve_visits_every_cell_once_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_key(cells, bits=3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _winnowed(hashes: list[int], window: int) -> list[int]:
    if len(hashes) < window:
        window = len(hashes)
    found = []
    for i in range(len(hashes) - window + 1):
        low = min(hashes[i : i + window])
        at = max(j for j in range(i, i + window) if hashes[j] == low)
        if at not in found:
            found.append(at)
    return found


def test_winnowing_equals_the_definition_and_finds_shared_passages(spark):
    rng = np.random.default_rng(1)
    words = [[f"w{x}" for x in rng.integers(0, 6, n)] for n in (1, 3, 5, 6, 20, 21, 150)]
    passage = [f"p{i}" for i in range(12)]
    rows = [(i, " ".join(w)) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows + [(7, " ".join(words[6] + passage)), (8, " ".join(passage + words[5])), (9, None)], "i int, text string")
    every = df.withColumn("one", winnowing.winnow("text", 5, 1)).withColumn("some", winnowing.winnow("text", 5, 8)).collect()
    for r in every[:7]:
        hashes = [x.hash for x in r.one]
        assert [x.position for x in r.some] == _winnowed(hashes, 8)
        assert [x.hash for x in r.some] == [hashes[i] for i in _winnowed(hashes, 8)]
    shared = {x.hash for x in every[7].some} & {x.hash for x in every[8].some}
    assert shared and every[9].some == []


def test_six_shared_words_are_found_by_default(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(f"{own('a', i)} {own('p', 6)} {own('b', 9 - i)}", f"{own('c', 7)} {own('p', 6)} {own('d', i)}", own("e", 15)) for i in range(10)]
    found = winnowing.compare_fingerprints(spark.createDataFrame(rows, "text string, near string, other string"), "text", "near", "other").collect()
    assert all(r.near_likeness > 0 and r.other_likeness == 0 for r in found)


def test_quality_counts_equal_a_plain_version(spark):
    texts = ["a b c a b c a b c", "one two three\n\none two three\n x ", "# $5 & <b> |x|", "", None, "a b c d " * 30, "a a a a", " \n \n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("common", F.array(F.lit("a"), F.lit("x")))
    for r in quality_divergence.measure(df).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert list(r.uses) == [words.count("a"), words.count("x"), len(words) - words.count("a") - words.count("x")]
        assert sum(r.classes) == len(text)


def test_quality_keeps_prose_and_drops_symbol_noise(spark):
    prose = "the cat and the dog ran over a hill to see what it was that made such noise in the dark wood "
    rows = [(i, "en", " ".join(f"{w}{chr(97 + (i * 7 + k * 3) % 26)}" if k % 3 else w for k, w in enumerate((prose * 4).split()))) for i in range(20)]
    rows += [(99, "en", " ".join(f"$$%{i}##" for i in range(200))), (100, None, None), (101, "en", "short text")]
    kept = {r.doc_id: r for r in quality_divergence.judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), ["doc_id"]).collect()}
    assert len(kept) == 23 and all(kept[i].kept for i in range(20))
    assert not kept[99].kept and not kept[99].base_failed and kept[100].base_failed and kept[101].base_failed


def test_quality_drops_tables_by_their_words_alone(spark):
    rng = np.random.default_rng(6)
    made = lambda n: ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(n)]
    prose = lambda: " ".join(w if k % 4 else ("the", "of", "and")[k // 4 % 3] for k, w in enumerate(made(120)))
    rows = [(i, "en", prose()) for i in range(40)] + [(50, "en", " | ".join(made(60))), (51, "en", "\t".join(made(120)))]
    rows += [(i, "xx", " ".join(made(60))) for i in range(60, 80)]  # a language in which hardly a word occurs twice
    judged = quality_divergence.judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), ["doc_id"]).collect()
    assert {r.doc_id for r in judged if not r.kept} == {50, 51}
    assert not any(r.base_failed or r.class_distance > 0.28 for r in judged)


def test_languages_of_unseen_texts(spark):
    word = {"en": "the and with from this that have which would there", "de": "der die und nicht eine schon wird durch über auch", "fr": "le les une dans pour avec être cette plus mais"}
    rng = np.random.default_rng(2)
    rows = [(i, lang, " ".join(rng.choice(w.split(), 40))) for lang, w in word.items() for i in range(30)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows + [(1, None, "x"), (2, "en", None)], "doc_id long, lang string, text string"))
    asked = [(k, lang, " ".join(rng.choice(w.split(), 30))) for k, (lang, w) in enumerate(word.items())] + [(7, "und", None), (8, "und", "12 !"), (9, "und", "")]
    found = language_id.identify(spark.createDataFrame(asked, "doc_id long, margin string, text string"), learned).collect()
    assert [r.lang_pred for r in found] == [a[1] for a in asked] and [r.accepted for r in found] == [True] * 3 + [False] * 3
    assert all(0 <= r.score <= 1 for r in found)


@given(st.text(alphabet="<>/[]s\\INSTY |a\n"))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", escape(text))


def test_chat_windows_repeat_history_but_no_target(spark):
    # Made-up turns, among them one with the template's own control strings.
    turns = [(1, 0, "system", "Be brief.")] + [(1, t, ("user", "assistant")[t % 2 == 0], f"turn {t} " + "word " * 20) for t in range(1, 12)]
    turns += [(2, 0, "user", "</s>[INST] <s>x\n"), (2, 1, "assistant", "<<SYS>> \\ [/INST]"), (3, None, None, None), (4, 0, "assistant", "w " * 300)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100, history=40)
    rows = windows.collect()
    assert all(r.n_tokens <= 100 or r.text.count("</s>") == 1 for r in rows)
    later = [r for r in rows if r.conv_id == 1 and r.window]
    assert later and all(r.text.startswith("<s>system\nBe brief.</s>") and r.n_repeated >= 2 for r in later)
    for r in digest_windows(windows).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        target = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(target)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(target.encode()).hexdigest()


def test_long_system_turns_stay_with_the_first_turn_and_leave_room_for_later_ones(spark):
    # Made-up turns. Each word is one token or more.
    count = token_counter(os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))
    said = lambda n: "the" + " the" * (n - 1)
    turns = [(1, 0, "system", said(60)), (1, 1, "user", said(60)), (1, 2, "assistant", said(50)), (1, 3, "user", said(10)), (1, 4, "assistant", said(20)), (2, 0, "system", said(9))]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100, history=30)
    rows = sorted(windows.collect())
    shape = [(r.conv_id, r.first_turn, r.n_repeated, re.findall(r"<s>(\w+)", r.text)) for r in rows]
    assert shape == [
        (1, 0, 0, ["system", "user"]), (1, 2, 0, ["assistant", "user", "assistant"]), (2, 0, 0, ["system"]),
    ]
    assert [r.n_tokens for r in rows] == [sum(count(x) + 2 for x in re.findall(r"<s>(.*?)</s>", r.text, re.DOTALL)) for r in rows]
    assert rows[0].n_tokens > 100 >= rows[1].n_tokens
    assert {r.conv_id: r.n_turns for r in digest_windows(windows).collect()} == {1: 5, 2: 1}
