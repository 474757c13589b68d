"""Corpus jobs over the stored tables, one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination, exact_dedup, html_text, language_id, language_model, mixing, near_dedup, packing, personal_data,
    substring_dedup, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents")).drop("row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixing.allotments(_table(spark, folder, "documents")).drop("row")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    hits = decontamination.benchmark_hits(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def _remainder(parts: int) -> Column:
    """Documents are split into folds by the CRC-32 of their id; one without an id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; the smallest id of a group is kept."""
    found = near_dedup.near_copies(_table(spark, folder, "documents"), 85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of the ids."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels"), _remainder(3) != 1)
    return toxicity.scores(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the ids."""
    docs = _table(spark, folder, "documents")
    model = language_id.learn(docs, _remainder(5) > 0)
    return language_id.languages(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_text.main_texts(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of the pattern spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    counts = [F.size(F.filter("base", _is_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from nine tenths of the ids."""
    found = language_model.text_scores(_table(spark, folder, "documents"), _remainder(10) != 0)
    return found.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses as repeated passages, and a hash of what is left."""
    found = substring_dedup.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens; the tokenizer is in the folder ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_documents(_table(spark, folder, "documents"), ranks)
