"""Role repair against trying every repair.  All chats are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

from sdkpulse.llm.chat import ENDING, INSERT, INSERTED, MERGE, ROLES, START, _relabel, format_chats

LEGAL = re.compile(r"(system )?(user assistant )+")


def cost_of(roles, path) -> float:
    total, last = 0.0, START
    for role, new in zip(roles, path):
        between = INSERTED[last, new]
        place = min(float("inf") if between is None else INSERT * len(between), MERGE if last == new else float("inf"))
        total, last = total + place + _relabel(role, new), new
    return total + ENDING[last]


def chats(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    out: dict = {}
    for r in sorted(format_chats(df).collect(), key=lambda r: r["place"]):
        out.setdefault(r["conv_id"], []).append(r)
    return out


def test_cheapest_of_all_repairs(spark):
    rng = random.Random(7)
    made_up = {i: [rng.choice(["system", "user", "assistant", "bot", None]) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    got = chats(spark, [(c, t, role, f"text{t}", "x") for c, roles in made_up.items() for t, role in enumerate(roles)])
    for conv_id, roles in made_up.items():
        path = [ROLES.index(r["role"]) for r in got[conv_id]]
        assert cost_of(roles, path) == min(cost_of(roles, p) for p in product(range(3), repeat=len(roles)))
        text = "".join(r["text"] for r in got[conv_id])
        assert LEGAL.fullmatch("".join(re.findall(r"<\|(?!end)(\w+)\|>", text + " ")[i] + " " for i in range(text.count("<|end|>"))))
        assert re.findall(r"text\d", text) == [f"text{t}" for t in range(len(roles))]


def test_long_conversation_crosses_parts(spark):
    rng = random.Random(8)
    roles = [rng.choice(["user", "assistant", "system"]) for _ in range(3000)]
    rows = [(1, t, role, "x" * 50, "") for t, role in enumerate(roles)] + [(c, 0, "user", "hello", "") for c in (0, 2)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = chats(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["place"] >> 33 for r in got[1]}) > 1
    text = "".join(r["text"] for r in got[1])
    found = re.findall(r"<\|(system|user|assistant)\|>", text)
    assert LEGAL.fullmatch(" ".join(found) + " ") and len(found) == text.count("<|end|>")


def test_turns_without_a_number_keep_their_order_and_speakers(spark):
    said = [("user", "yes"), ("user", "yes"), ("assistant", "ok"), ("user", "go on"), ("user", "go on"), ("assistant", "done")]
    got = chats(spark, [(1, None, role, text, None) for role, text in said])
    assert [r["role"] for r in got[1]] == [role for role, _ in said]
    assert re.findall("yes|ok|go on|done", "".join(r["text"] for r in got[1])) == [text for _, text in said]


def test_odd_rows(spark):
    got = chats(spark, [(1, 0, "User ", None, None), (1, 0, "User ", None, None), (None, None, None, "hi", None)])
    assert "".join(r["text"] for r in got[1]) == "<|user|>\n<|end|>\n<|assistant|>\n<|end|>\n"
    assert len(got[1]) == 1 and len(got[None]) == 1
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
