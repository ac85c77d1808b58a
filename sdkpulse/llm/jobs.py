"""The operators applied to whole tables of a folder, one function for each result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from sdkpulse.llm import (
    chat, embedding_dedup, fertility, filter_audit, language, licenses, merkle, mixing, packing, paragraphs, simhash, suffix_dedup, topk,
)
from sdkpulse.sources.tables import read_table

#: Small sources weigh more than their number of documents: weights are counts to this power.
MIXTURE_EXPONENT = 0.7


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its piece of the rendered chat."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def paragraph_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each long passage with a copy and paragraph with a near copy, with its component, and whether it is removed."""
    return paragraphs.repeated_paragraphs(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, by a model fitted on a sample of the labelled documents."""
    model = language.fit(read_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    return language.identify(read_table(spark, folder, "pages"), model)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, repetition and tokenizer measures of each document, and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    out = fertility.quality(documents, vocabulary_file("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *fertility.MEASURES)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 200 bytes, and a digest of what remains without them."""
    out = suffix_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the component of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack(documents, vocabulary_file("word_bpe_49k.json").decode())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of each document in a mixture that favours small sources."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.interleave(documents, mixing.tempered_weights(documents, MIXTURE_EXPONENT))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a licence, and which licences its wording shows."""
    return licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by integer inner product."""
    vectors = topk.integer_vectors(read_table(spark, folder, "embeddings"))
    return topk.search(vectors.where("vec_id % 50 = 0"), vectors, 5)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of each document, checked on a copy in which about every fifth text lost its capital letters."""
    documents = read_table(spark, folder, "documents").select(*merkle.FIELDS)
    capitals = filter_audit.CAPITALS.decode()
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(damaged, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    out = merkle.manifest(documents, {"text": text})
    return out.select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, for every order of the filters."""
    return filter_audit.audit(read_table(spark, folder, "documents").select("doc_id", "source", "text"), read_table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the component of near duplicates of each vector."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))
