"""Proofs of the manifest against a tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sdkpulse.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, position string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes: list[str], i: int) -> tuple[list[str], str]:
    """What lies beside the way from a node to the top, and the top."""
    beside = []
    while len(nodes) > 1:
        start = i - i % 16
        beside += [n for j, n in enumerate(nodes[start : start + 16], start) if j != i]
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        i //= 16
    return beside, nodes[0]


def expected(rows) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [plain_leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))] for s in sources}
    subroots = [climb(leaves[s], 0)[1] for s in sources]
    out = {}
    for k, s in enumerate(sources):
        upper, root = climb(subroots, k)
        for i, leaf in enumerate(leaves[s]):
            out[leaf] = (subroots[k], root, digest(*climb(leaves[s], i)[0], *upper))
    return out


@pytest.mark.parametrize("height", [1, 3])
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rng = random.Random(height)
    rows = [(i, rng.choice(["big"] * 9 + ["Ä", "z", "", None]), "en", i, f"Text {i}", 0, "") for i in range(700)]
    rows += [(1000 + i, f"s{i}", None, None, None, 0, "") for i in range(20)]
    rows += [(5000, "of sixteen", "x", 1, f"{i}", 0, "") for i in range(16)] + [(None, "big", None, None, "no id", 0, "")] * 2
    rng.shuffle(rows)
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}).collect()
    want = expected(rows)
    assert len(got) == len(rows) and {r["leaf"] for r in got} == set(want)
    for r in got:
        assert (r["subroot"], r["root"], r["proof"]) == want[r["leaf"]]
        changed = r["doc_id"] is not None and r["doc_id"] % 3 == 0 and r["doc_id"] < 700
        assert (r["folded"] == r["root"]) != changed


def test_one_leaf_is_its_own_root_and_no_rows_have_none(spark):
    rows = spark.createDataFrame([(7, None, None, None, None, 0, "")], SCHEMA)
    (only,) = merkle.manifest(rows).collect()
    leaf = digest("1:7----")
    assert tuple(only) == (7, leaf, leaf, leaf, digest(), leaf)
    assert merkle.manifest(rows.where("false")).count() == 0


def test_layout_cuts_at_half_height():
    for height in range(5):
        places = merkle.addresses(height)
        assert [len(p) for p in places] == [16**d for d in range(height + 1)]
        assert sorted(int(i) for p in places for i in p) == list(range(sum(16**d for d in range(height + 1))))
    # Four levels: the root and its 16 children first, then each grandchild with its own children.
    assert merkle.addresses(3)[1].tolist() == list(range(1, 17))
    assert merkle.addresses(3)[2][:2].tolist() == [17, 34] and merkle.addresses(3)[3][:2].tolist() == [18, 19]
