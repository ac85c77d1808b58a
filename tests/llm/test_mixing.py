"""The mixture keeps every document and every deadline."""

from __future__ import annotations

import heapq
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sdkpulse.llm.mixing import CYCLE, STRETCH, in_mixture_order, interleave, schedule, shares, tempered_weights

SCHEMA = "doc_id long, source string, slot string"


def earliest_deadline_first(sources):
    """A plain queue: ``(source, turn, release, deadline, slot)`` of each block of ``{source: (slots, cycle, blocks)}``."""
    coming = sorted(
        (turn * cycle // slots, -(-(turn + 1) * cycle // slots), source, turn)
        for source, (slots, cycle, blocks) in sources.items() for turn in range(blocks)
    )
    released, rows, slot = [], [], 0
    while coming or released:
        if not released:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            release, deadline, source, turn = coming.pop(0)
            heapq.heappush(released, (deadline, source, release, turn))
        deadline, source, release, turn = heapq.heappop(released)
        rows.append((source, turn, release, deadline, slot))
        slot += 1
    return rows


def test_schedule_meets_every_deadline(spark):
    weights = spark.createDataFrame([("a", 50.0), ("b", 30.3), ("c", 7.1), ("d", 0.0), ("e", None)], "source string, weight double")
    rows = schedule(shares(weights, 97).withColumn("blocks", F.col("slots"))).collect()
    assert sorted(r["slot"] for r in rows) == list(range(97))
    assert {r["source"] for r in rows} == set("abcde")
    slots = Counter(r["source"] for r in rows)
    served = Counter()
    for r in sorted(rows, key=lambda r: r["slot"]):
        own = slots[r["source"]]
        assert math.floor(r["turn"] * 97 / own) == r["release"] <= r["slot"] < r["deadline"] == math.ceil((r["turn"] + 1) * 97 / own)
        served[r["source"]] += 1
        assert all(abs(served[s] - (r["slot"] + 1) * n / 97) < 1 for s, n in slots.items())


def test_schedule_equals_a_plain_queue(spark):
    # Some sources run out early, one has nothing, and one is left alone with free slots between its blocks.
    sources = {"a": (40, 100, 9), "b": (25, 100, 30), "c": (20, 100, 0), "d": (14, 100, 3), "": (1, 100, 4)}
    shared = spark.createDataFrame([(s, *v) for s, v in sources.items()], "source string, slots long, cycle long, blocks long")
    got = schedule(shared).orderBy("place").collect()
    assert [r["place"] for r in got] == list(range(46))
    assert [(r["source"], r["turn"], r["release"], r["deadline"], r["slot"]) for r in got] == earliest_deadline_first(sources)
    assert schedule(shared.where("false")).count() == 0


def test_more_sources_than_slots(spark):
    weights = spark.range(30).select(F.col("id").cast("string").alias("source"), F.lit(1.0).alias("weight"))
    assert {r["slots"] for r in shares(weights, 10).collect()} == {1}


def test_every_document_has_one_place(spark):
    rows = [(i, "large" if i % 3 else f"small{i % 4}", "x") for i in range(900)] + [(1000, None, "x"), (None, "large", None), (5, "large", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = interleave(df, tempered_weights(df, 0.5), slots=110, stretch=20).collect()
    assert Counter((r["doc_id"], r["source"], r["slot"]) for r in got) == Counter(rows)
    assert len({r["_position"] for r in got}) == len(rows)
    assert max(Counter(r["_slot"] for r in got).values()) == math.ceil(len(rows) / 110)
    assert all(r["_release"] <= r["_slot"] < r["_deadline"] for r in got)
    assert Counter(map(tuple, in_mixture_order(df, tempered_weights(df, 0.5)).collect())) == Counter(rows)
    ordered = in_mixture_order(df, tempered_weights(df, 0.5), position="slot").collect()
    assert [r["slot"] for r in ordered] == sorted({r["slot"] for r in ordered}) and len(ordered) == len(rows)
    assert interleave(df.where("false"), tempered_weights(df, 0.5)).count() == 0


@pytest.mark.parametrize(("sources", "size"), [(20, 1), (20, 9), (500, 4), (1500, 1)])
def test_shares_follow_the_given_weights(spark, sources, size):
    weight = {str(i): 0.7 / (sources - 1) for i in range(1, sources)} | {"0": 0.3}
    length = 12_000
    # No source runs out before the end of the stretch that the length ends in.
    n = {s: math.ceil(w * (length + STRETCH * size)) + 3 * size for s, w in weight.items()}
    rows = spark.createDataFrame(list(n.items()), "source string, n int")
    rows = rows.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select(F.xxhash64("source", "i").alias("doc_id"), "source")
    weights = spark.createDataFrame(list(weight.items()), "source string, weight double")
    placed = interleave(rows, weights, slots=math.ceil(sum(n.values()) / size)).select("source", "_position").orderBy("_position").limit(length).collect()
    served = Counter()
    # Weights are rounded to parts of the cycle.
    most = size * (1 + length / CYCLE)
    for before, r in enumerate(placed):
        source = r["source"]
        # A source is furthest from its share just before and just after its turn.
        assert abs(served[source] - weight[source] * before) < most
        served[source] += 1
        assert abs(served[source] - weight[source] * (before + 1)) < most
    assert all(abs(served[s] - w * length) < most for s, w in weight.items())
