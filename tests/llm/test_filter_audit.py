"""The audit against filters applied one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from sdkpulse.llm.filter_audit import audit

DOCUMENTS = "doc_id long, source string, text string, good string, fails int"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(name: str, row: tuple, rows: list[tuple]) -> bool:
    text = row[2] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if name == "A":
        return len(words) < 200
    if name == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if name == "C":
        return 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
    if name == "D":
        return bool(re.search(r"[#$%&*|]", text))
    return any((r[2] or "") == text and r[0] < row[0] for r in rows)


def plain(rows: list[tuple], labels: dict) -> set:
    out = set()
    failed = {r[0]: {n for n in "ABCDE" if fails(n, r, rows)} for r in rows}
    for part in {r[1] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[1] or "") == part]
        found, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                before = [i for i in ids if i not in left and name in failed[i]]
                left = [i for i in left if i not in gone]
                shapley[name] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                alone = sum(failed[i] == {name} for i in ids)
                found.append(("".join(order), step, len(left), len(gone), len(before), alone, *lost))
        out |= {(part, *row, shapley[row[0][row[1] - 1]]) for row in found}
    return out


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(12)
    texts = [None, "", " \n", "É" * 300, "# " + "x " * 250]
    for _ in range(60):
        words = [rng.choice(["Ab", "c", "dé", "EF", "g|", "h"]) + (str(rng.randrange(10**6)) if rng.random() < 0.6 else "") for _ in range(rng.choice([150, 200, 230]))]
        texts.append(rng.choice([" ", " ", "\v"]).join(words) if rng.random() < 0.8 else " ".join(f"w{i}" for i in range(260)))
    rows = [(i, rng.choice(["big", "big", "big", "x", "", None]), rng.choice(texts), "", 0) for i in range(200)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 260, 2)}
    documents = spark.createDataFrame(rows, DOCUMENTS)
    marks = spark.createDataFrame([(i, *v, "") for i, v in labels.items()] + [(None, 1, 1, "")], LABELS)
    got = audit(documents, marks).collect()
    assert len(got) == 600 * len({r[1] or "" for r in rows})
    assert {tuple(r) for r in got} == plain(rows, labels)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "same", "", 0), (1, "a", "same", "", 0), (1, "b", "same", "", 0), (None, "a", "same", "", 0), (None, "b", "other", "", 0)]
    marks = spark.createDataFrame([(1, 1, 0, ""), (1, 0, 1, "")], LABELS)
    got = {r["part"]: r for r in audit(spark.createDataFrame(rows, DOCUMENTS), marks).where("filter_order = 'EABCD' and step = 1").collect()}
    assert [(p, got[p]["kept"], got[p]["removed"], got[p]["good_lost"], got[p]["toxic_lost"]) for p in "ab"] == [("a", 1, 2, 1, 1), ("b", 1, 1, 1, 1)]
    assert audit(spark.createDataFrame([], DOCUMENTS), marks).count() == 0
