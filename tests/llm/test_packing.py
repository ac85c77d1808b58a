"""Packed sequences give back every document."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sdkpulse.llm.packing import pack


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.mark.parametrize("shard", [300, 100_000])
def test_round_trip_and_no_padding(spark, vocabulary, shard):
    rng = random.Random(1)
    subjects = [["cats", "purr", "softly"], ["stars", "burn", "Hydrogen"], ["Bread", "needs", "yeast's", "né́e", "42"]]
    texts = {i: " ".join(rng.choice(subjects[i % 3]) for _ in range(rng.randrange(90))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "word\n\n other  \t tabs and <|endoftext|> ", 103: "long " * 3000}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, length string").coalesce(2)
    rows = pack(df, vocabulary, window=64, shard_tokens=shard).collect()

    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r["doc_tokens"] == len(ids) for r in pieces)
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        size = 0
        for r in pieces:
            assert r["offset"] == size
            size += r["length"]
        assert size <= 64 and size & (size - 1) == 0


def test_neighbours_share_a_subject(spark, vocabulary):
    rng = random.Random(2)
    words = [[f"{c}{d}" for d in "abcdefgh"] for c in ("zu", "ka", "mi", "po")]
    rows = [(i, " ".join(rng.choice(words[i % 4]) for _ in range(12))) for i in range(200)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary, window=256).collect()
    by: dict[int, list[int]] = {}
    for r in pieces:
        by.setdefault(r["sequence_id"], []).append(r["doc_id"] % 4)
    same = sum(max(map(s.count, s)) for s in by.values()) / len(pieces)
    assert same > 0.8


def test_no_documents(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_order_is_kept_whatever_file_is_read_first(spark, vocabulary, scratch):
    # Later documents are longer, so their files are larger and read first.
    rows = spark.range(0, 400, 1, 8).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' '), cast(1 + id / 8 as int))").alias("text"), F.col("id").alias("at"))
    rows.write.parquet(f"{scratch}/documents")
    pieces = pack(spark.read.parquet(f"{scratch}/documents"), vocabulary, window=64, shard_tokens=1, position="at").collect()
    packed = [r["doc_id"] for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"]))]
    assert packed == sorted(packed) and set(packed) == set(range(400))
