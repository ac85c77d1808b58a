"""Byte-exact removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sdkpulse.llm.suffix_dedup import remove_repeats, sort_suffixes, without_repeats

SCHEMA = "doc_id long, text string, start string"


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    starts: dict[bytes, list] = {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for k, b in data.items():
        for i in range(len(b) - length + 1):
            starts.setdefault(b[i : i + length], []).append((k, i))
    gone = {k: bytearray(len(b)) for k, b in data.items()}
    for found in starts.values():
        if len(found) > 1:
            for k, i in found:
                gone[k][i : i + length] = b"\1" * length
    return {k: bytes(x for x, g in zip(b, gone[k]) if not g) for k, b in data.items()}


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Invented texts: unrelated, near copies, shared passages, periodic, odd."""
    rng = random.Random(seed)
    words = ["lorem", "ipsum", "dolor", "é", "sit", "amet", "x", "日本"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passage, near = text(12), text(80)
    out = {i: text(rng.randrange(60)) for i in range(30)}
    out |= {100 + i: text(9) + passage + text(9) for i in range(12)}
    for i in range(12):
        changed = near.split(" ")
        changed[rng.randrange(80)] = "changed"
        out[200 + i] = " ".join(changed)
    return out | {300: near, 301: near, 302: "ab" * 200, 303: "b" * 90, 304: None, 305: "", 306: "short"}


@pytest.mark.parametrize("sorted_at_most", [1000, 4])
def test_equals_brute_force(spark, sorted_at_most):
    texts = made_up_texts(sorted_at_most)
    df = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], SCHEMA)
    got = remove_repeats(df, 40, sorted_at_most).collect()
    expected = brute_force(texts, 40)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert all(r["n_removed"] == r["n_bytes"] - len(expected[r["doc_id"]]) and r["start"] == "extra" for r in got)
    assert {r["doc_id"]: r["n_spans"] for r in got}[302] == 1


def test_no_rows_and_rows_without_id(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    repeated = spark.createDataFrame([(None, "word " * 9, ""), (1, "other text", "")], SCHEMA)
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeats(repeated, 20).collect()} == {None: 45, 1: 0}


def test_repeated_ids_and_clashing_names(spark):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice("abcdefgh") for _ in range(300))
    shared, other = text(), text()
    rows = [(1, shared, "x"), (1, other, "y"), (None, "start " + shared, "z"), (3, None, "w")]
    names = {"start": "n_bytes", "doc_id": "doc_id", "text": "text"}
    df = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed(names).withColumns({"n_removed": F.lit("r"), "kept": F.lit("k"), "n_chars": F.lit(7).cast("long")})
    got = {(r["n_bytes"], r["text"], r["n_chars"], r["n_removed"], r["kept"]) for r in without_repeats(df).collect()}
    assert got == {("x", "", 0, "r", "k"), ("y", other, 7, "r", "k"), ("z", "start ", 6, "r", "k"), ("w", None, 7, "r", "k")}
    counted = {(r["text"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in remove_repeats(df).collect()}
    assert (shared, 300, 300, b"") in counted and (other, 300, 0, other.encode()) in counted


def test_sorts_suffixes_within_groups():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    start, group = np.arange(560), rng.integers(0, 5, 560)
    order = sort_suffixes(data, start, group, 40)
    keys = [(group[i], data[i : i + 40].tobytes()) for i in order]
    assert keys == sorted(keys)
