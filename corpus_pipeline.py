"""From raw documents to packed training sequences.

Each stage is written as Parquet and read again by the next, so a lost
executor costs one stage at most.  All stages but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sdkpulse.llm import fertility, mixing, packing, simhash, suffix_dedup
from sdkpulse.llm.jobs import MIXTURE_EXPONENT, vocabulary_file
from sdkpulse.llm.tables import keep
from sdkpulse.sources.tables import read_table

#: The column that carries the mixture's order from its stage to packing.
POSITION = "mixture_position"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are too short, repetitive or no text of their language go."""
    return fertility.keep_good(docs, vocabulary_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that several documents share are cut from the texts."""
    return suffix_dedup.without_repeats(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are put in an order that mixes their sources by target weight, and numbered in it."""
    return mixing.in_mixture_order(docs, mixing.tempered_weights(docs, MIXTURE_EXPONENT), position=POSITION)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids are packed into sequences, stretch by stretch of the mixture."""
    return packing.pack(docs, vocabulary_file("word_bpe_49k.json").decode(), position=POSITION)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
