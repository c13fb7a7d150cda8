"""The text operators on the ``documents`` table of a data folder, each over all
rows and whole texts. ``tokenizers`` is the folder of vocabulary files; without it,
the environment variable TOKENIZER_DIR names the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import byte_bpe, curve_packing, language_id, ngram_model, quality_divergence, secret_scan, shingle_join, stratified_shards, token_alignment
from costlens.llm.word_tokens import tokenizer_folder
from costlens.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A stable fold of each document, from 0."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the documents that nothing was learned from.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (F.coalesce(_fold(3), F.lit(0)) == 1).alias("held_out"))
    dictionaries = language_id.learn_dictionaries(documents.where("not held_out"))
    return language_id.identify(documents, dictionaries).select("doc_id", "held_out", "lang_pred", "score", "margin", "accepted")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (F.coalesce(_fold(10), F.lit(1)) == 0).alias("held_out"))
    model = ngram_model.train(documents.where("not held_out"))
    scored = ngram_model.score(documents, model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    judged = quality_divergence.judge_quality(read_table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = os.path.join(tokenizer_folder(tokenizers), "byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return encoded.withColumn("decoded", byte_bpe.decode("ids", ranks)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, so that each shard has the mixture of sources."""
    return stratified_shards.shard_documents(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    ranks = os.path.join(tokenizer_folder(tokenizers), "byte_bpe_50k.tiktoken")
    pieces = curve_packing.pack_documents(read_table(spark, data_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of every document that look like credentials: their number by form, and
    all of them as ``kind:start:end``."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    formed = F.filter("found", lambda s: s["kind"] != secret_scan.ENTROPY)
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(written(formed), 256).alias("base_sha256"), written(F.col("found")).alias("spans")
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, and how usual
    those pairs are in all documents."""
    byte_level, pieces = (os.path.join(tokenizer_folder(tokenizers), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    counted = token_alignment.count_links(aligned, token_alignment.vocabulary_sizes(byte_level, pieces))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
