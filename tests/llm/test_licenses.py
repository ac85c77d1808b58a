"""Licence names against a plain search, and labels by template."""

from __future__ import annotations

import random
import re

from sdkpulse.llm.licenses import TEMPLATES, scan

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SCHEMA = "doc_id long, text string, score string"


def plain_scan(text: str | None) -> tuple:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    at = [(i, n) for n in NAMES for i in range(len(words)) if words[i : i + len(n.split())] == n.split()]
    starts = [i for i, _ in at]
    labels = ",".join(sorted({NAMES[n] for _, n in at}))
    return len(words), len(at), min(starts, default=None), max(starts, default=None), labels


def test_names_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    parts = [*NAMES, "GNU General", "public", "license", "CC", "by-nc", "MIT", "é", "x9", "Apache\nLicense,"]
    texts = [rng.choice([" ", "-", "\n", ". "]).join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(80)]
    texts += [None, "", "...", "cc by", "ccby", "MIT" + " " * 50 + "license", "cc by " * 3000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in scan(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_scan(text)
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_templates_and_odd_rows(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."
    rows = [
        (1, mit, None),
        (2, "He was hereby granted free of charge.", None),
        (3, "Licensed under the Apache License, Version 2.0", None),
        (4, "Licensed under CC BY-NC 4.0.", None),
        (5, "same id: mit license", None),
        (5, "same id: cc by", None),
        (None, "no id", None),
        (None, "apache license", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r["doc_id"], r["n_base"], r["labels"]) for r in scan(df).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 0, "mit"), (2, 0, ""), (3, 1, "apache,apache-2.0"), (4, 1, "cc-by,cc-by-nc"), (5, 1, "mit"), (5, 1, "cc-by"), (None, 0, ""), (None, 1, "apache")], key=str
    )
    assert scan(df.where("false")).count() == 0


def test_whole_and_edited_licence_texts(spark):
    whole = [t for t in TEMPLATES if len(t.text.split()) > 50]
    rng = random.Random(4)
    rows, labels = [], {}
    for number, t in enumerate(whole):
        words = t.text.split()
        for i, text in enumerate([" ".join(words), "some words before " + t.text + " and after"]):
            rows.append((10 * number + i, text, None))
            labels[10 * number + i] = t.label
        # One word is put in and another left out.
        rows.append((10 * number + 2, " ".join(words[:10] + ["kindly"] + words[10:40] + words[41:]), None))
        labels[10 * number + 2] = t.label
        # The same words in another order are no licence.
        rng.shuffle(words)
        rows.append((10 * number + 3, " ".join(words), None))
        labels[10 * number + 3] = ""
    got = {r["doc_id"]: r["labels"] for r in scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == labels
