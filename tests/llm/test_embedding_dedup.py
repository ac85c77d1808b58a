"""Near-duplicate vectors against all pairs compared."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sdkpulse.llm import embedding_dedup
from tests.llm.test_simhash import roots

SCHEMA = "vec_id long, embedding array<float>, label int, digest string, node int"


def plain(rows: list[tuple]) -> dict:
    """Links and component of each vector."""
    usable = [(i, np.array(v, float), k) for i, v, k, *_ in rows if k is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    pairs = []
    for n, (i, v, k) in enumerate(usable):
        for j, w, m in usable[:n]:
            if k == m and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= 0.98:
                pairs.append((i, j))
    component = roots([r[0] for r in rows], pairs)
    return {r[0]: (sum(r[0] in p for p in pairs), component[r[0]]) for r in rows}


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "SLICE", 5)
    rng = np.random.default_rng(block)
    vectors = []
    for _ in range(25):  # chains, whose ends are not close to each other
        v = rng.standard_normal(16)
        for _ in range(rng.integers(1, 12)):
            vectors.append(v * rng.uniform(0.1, 50))
            v = v + rng.standard_normal(16) * 0.12 * np.linalg.norm(v) / 4
    vectors += [vectors[3]] * 30 + [rng.standard_normal(5) for _ in range(20)]
    order = rng.permutation(len(vectors))
    rows = [(int(i), np.float32(v).tolist(), int(rng.random() < 0.2), "", 0) for i, v in zip(order, vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.inf] * 16, [math.nan] * 16]
    rows += [(1000 + i, v, 0, "", 0) for i, v in enumerate(odd)] + [(2000 + i, rows[0][1], None, "", 0) for i in range(2)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == plain(rows)
    assert len(got) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_repeated_and_missing_ids(spark):
    rows = [(5, [1.0, 0.0], 1, "", 0), (5, [0.0, 1.0], 1, "", 0), (None, [-0.0, 2.0], 1, "", 0), (None, [1.0, 1.0], 1, "", 0)]
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(5, 0, 5, True), (5, 1, 5, True), (None, 1, 5, False), (None, 0, None, True)}
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_find_nearly_all_pairs_at_the_threshold():
    for n in (10, 10**5, 10**9):
        tables, directions = embedding_dedup.table_sizes(n)
        assert (1 - embedding_dedup.agreement(0.2) ** directions) ** tables <= 1e-4
        assert n * embedding_dedup.agreement(math.sqrt(2)) ** directions <= 50
    rng = np.random.default_rng(1)
    a = rng.standard_normal((20000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    tables, directions = embedding_dedup.table_sizes(10**5)
    met = (embedding_dedup.bucket_keys(a, tables, directions) == embedding_dedup.bucket_keys(b, tables, directions)).any(axis=1)
    assert met.mean() > 0.999
