"""Paragraph components against comparing all pairs, and passages wherever they stand."""

from __future__ import annotations

import random

from sdkpulse.llm.paragraphs import LONG, PASSAGE, repeated_paragraphs
from tests.llm.test_simhash import roots


def shingles(line: str) -> frozenset:
    words = line.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_components_of_all_similar_pairs(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    documents = []
    for group in range(12):
        original = line(rng.randrange(20, 120)).split()
        for _ in range(rng.choice([1, 2, 3, 40])):
            copy = list(original)
            for _ in range(rng.randrange(len(copy) // 25 + 2)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(10**6))
            documents.append("\n".join([line(12), " ".join(copy).upper(), "too short"]))
    documents += [None, "", "\n\n", documents[0]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(documents)], "doc_id long, text string, component string")

    places = {(i, p): shingles(x) for i, t in enumerate(documents) for p, x in enumerate((t or "").split("\n")) if len(x.split()) >= LONG}
    keys = sorted(places)
    similar = [(a, b) for i, a in enumerate(keys) for b in keys[:i] if len(places[a] & places[b]) >= 0.8 * len(places[a] | places[b])]
    root = roots(keys, similar)
    expected: dict = {}
    for k in keys:
        expected.setdefault(root[k], set()).add(k)

    starts = {}
    for i, t in enumerate(documents):
        before = 0
        for p, x in enumerate((t or "").split("\n")):
            starts[i, before] = p
            before += len(x.split())

    got: dict = {}
    for r in repeated_paragraphs(df).where(f"n_words != {PASSAGE}").collect():
        got.setdefault(r["component"], {})[r["doc_id"], starts[r["doc_id"], r["start"]]] = r["removed"]
    assert {frozenset(g) for g in got.values()} == {frozenset(g) for g in expected.values() if len(g) > 1}
    assert all([k for k, removed in g.items() if not removed] == [min(g)] for g in got.values())


def test_passages_within_and_across_paragraphs(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    common, passages = words(12), [words(LONG), words(LONG + 30)]
    documents, held = [], []
    for i in range(60):
        passage = passages[i % 3] if i % 3 < 2 else []
        text = words(rng.randrange(40)) + passage + words(rng.randrange(60))
        line_ends = {rng.randrange(len(text) + 1) for _ in range(3)}
        body = "".join(w + ("\n" if n in line_ends else " ") for n, w in enumerate(text))
        documents.append(" ".join(common) + "\n" + body)
        held.append(bool(passage))
    df = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    got: dict = {}
    for r in repeated_paragraphs(df).where(f"n_words = {PASSAGE}").collect():
        run = tuple(documents[r["doc_id"]].split()[r["start"] : r["start"] + r["n_words"]])
        got.setdefault(r["component"], []).append((r["doc_id"], run, r["removed"]))
    assert {i for rows in got.values() for i, _, _ in rows} == {i for i, has in enumerate(held) if has}
    for rows in got.values():
        assert len(rows) > 1 and len({run for _, run, _ in rows}) == 1
        assert [i for i, _, removed in rows if not removed] == [min(i for i, _, _ in rows)]


def test_no_paragraphs(spark):
    assert repeated_paragraphs(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
