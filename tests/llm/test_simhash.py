"""SimHash components against all pairs compared."""

from __future__ import annotations

import random

import xxhash

from sdkpulse.llm.components import connected_components
from sdkpulse.llm.simhash import close_fingerprints, fingerprint, keep_one_of_each, near_duplicates
from sdkpulse.llm.suffix_dedup import without_repeats


def roots(nodes, links) -> dict:
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text: str) -> int:
    words = ["".join(c.lower() if c < "\x7f" else c for c in w) for w in text.split()]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(3)
    for n in (0, 1, 3, 4, 5, 300, 1200):
        text = " ".join(rng.choice(["Ab", "É", "of", "the", "x9"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_every_close_pair(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        center = rng.getrandbits(64)
        for _ in range(12):
            values.add(center)
            for _ in range(rng.randrange(6)):
                center ^= 1 << rng.randrange(64)
    values = sorted(v - (1 << 63) for v in values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    close = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    got = [(r["a"], r["b"]) for r in close_fingerprints(df).collect()]
    assert roots(values, got) == roots(values, close)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(20)] + [(7, 7), (300, 301), (301, 300)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = roots({n for link in links for n in link}, links)
    assert got == expected


def test_odd_rows(spark):
    copy = "some words that two documents have in common here"
    rows = [(5, copy, 1), (2, copy.upper(), 2), (9, None, 3), (3, " \n", 4), (4, "", 5), (None, "without an id", 6), (8, "x" * 100_000, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(df).collect()}
    assert got == {5: 2, 2: 2, 9: 3, 3: 3, 4: 3, None: None, 8: 8}
    assert {r["doc_id"] for r in keep_one_of_each(df).collect()} == {2, 3, None, 8}
    assert near_duplicates(df.where("false")).count() == 0


def test_one_copy_of_a_repeated_row_keeps_its_text(spark):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    twice, other, unnamed, alone = text(), text(), text(), text()
    rows = [(1, twice), (1, twice), (7, twice), (1, other), (7, other), (None, unnamed), (None, unnamed), (9, alone)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_repeats(keep_one_of_each(df)).collect()
    assert sorted(r["text"] for r in left) == sorted([twice, other, unnamed, alone])
