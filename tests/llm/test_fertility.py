"""Text measures against plain counting, and the bands on made-up languages."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sdkpulse.llm.fertility import keep_good, quality


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    duplicates = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_counts(spark, model):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b#", "é|", "日本", "c d", "<x>"])
    texts = [rng.choice(["", "\n", " \t"]).join([word() + rng.choice([" ", "\n", "  ", "\r\n"]) for _ in range(n)]) for n in [0, 1, 7, 9, 30, 200, 900]]
    texts += ["one two three four five six seven eight " * 3, "same line\n" * 5, None, " \n "]
    df = spark.createDataFrame([(i, t, "en" if i % 2 else None, True) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept boolean")
    for r in quality(df, model).collect():
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert counts == plain_counts(texts[r["doc_id"]] or "")
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_bands_reject_what_is_no_text_of_the_language(spark, model):
    rng = random.Random(5)
    words = "the river runs past old stone houses where people talk about weather bread music and long summer days".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(40, 300))), "en") for i in range(600)]
    junk = [
        (1000, " ".join("".join(rng.choice("ᚠᚢᚦᚨᚱᚲᚷᚹᚺᚾ") for _ in range(6)) for _ in range(80)), "en"),
        (1001, " ".join("".join(rng.choice("xqzjkvw0123456789/+") for _ in range(40)) for _ in range(40)), "en"),
    ]
    df = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_good(df, model).collect()} == {r[0] for r in rows}
    assert keep_good(df.where("false"), model).count() == 0
    # The verdict doesn't hang on how many texts there are, of this language or at all.
    for language, n in (("en", 40), ("en", 60), ("rare", 600)):
        few = df.where(f"doc_id < {n}").unionByName(df.where("doc_id >= 1000").withColumn("lang", F.lit(language)))
        assert {r["doc_id"] for r in keep_good(few, model).collect()} == set(range(n))
    # Rows that share an id, or have none, are judged one by one.
    odd = spark.createDataFrame([(5, junk[1][1], "en"), (None, junk[1][1], "en"), (None, rows[0][1], "en")], df.schema)
    left = [(r["doc_id"], r["text"]) for r in keep_good(df.where("doc_id < 600").unionByName(odd), model).collect()]
    assert len(left) == 601 and (5, rows[5][1]) in left and (None, rows[0][1]) in left
