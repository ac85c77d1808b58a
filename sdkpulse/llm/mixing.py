"""Interleave sources so that every stretch of the corpus has the target mixture.

The documents of a source form blocks.  A source with a share ``w`` of the mixture
is due a block every ``1 / w`` slots: its block ``i`` is released at slot
``floor(i / w)`` and has to be served before slot ``ceil((i + 1) / w)``.  Each slot
goes to the released block with the earliest deadline.  As the shares add up to
one, every deadline is met, and a source is never a whole block away from its
share.

Only blocks queue, not documents.  A block is as large as it takes to have
``SLOTS`` full ones in the corpus, so the queue is as short for a large corpus as
for a small one, and documents find their block's slot by a join.  Blocks of
``STRETCH`` slots are then dealt out together, a document from each in turn.  So
neighbours come from many sources however large the blocks are, and each source
still stays within one block of its share, counted at any document up to the
stretch in which the first source runs out.

No document is dropped or repeated.  Where a source has run out, the others go
on by their own deadlines.  The queue takes time in proportion to blocks times
sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Parts of the whole that weights are rounded to.
CYCLE = 1 << 30
#: Full blocks in a corpus.  Each source adds one at most that is not full.
SLOTS = 1 << 13
#: Slots whose blocks are dealt out together.
STRETCH = 256
#: Blocks that are served before their list is put away.
AT_ONCE = 128
#: Parts into which each source is cut to number its documents.
PARTS = 1024


def _source(documents: DataFrame) -> Column:
    return F.coalesce(documents["source"].cast("string"), F.lit(""))


def tempered_weights(documents: DataFrame, exponent: float) -> DataFrame:
    """``(source, weight)``: document counts to the power ``exponent``; below 1 it favours small sources."""
    return documents.groupBy(_source(documents).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def shares(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """``(source, slots, cycle)``: the cycle's slots shared out by weight, one at least for each source.

    Null, zero and negative weights count as the least possible one.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    # A row for each source is all there is in these windows.
    everything = Window.partitionBy()
    exact = F.lit(1.0) * F.greatest(F.lit(cycle) - F.count(F.lit(1)).over(everything), F.lit(0)) * F.col("weight")
    rows = weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    rows = rows.withColumn("exact", F.coalesce(exact / F.nullif(F.sum("weight").over(everything), F.lit(0.0)), F.lit(0.0)))
    rows = rows.withColumn("slots", F.floor("exact").cast("long") + 1)
    missing = F.greatest(F.lit(cycle), F.count(F.lit(1)).over(everything)) - F.sum("slots").over(everything)
    rank = F.row_number().over(everything.orderBy((F.floor("exact") - F.col("exact")), "source"))
    count = F.count(F.lit(1)).over(everything)
    extra = F.floor(missing / count) + F.when(rank <= missing % count, 1).otherwise(0)
    rows = rows.select("source", (F.col("slots") + extra).cast("long").alias("slots"))
    return rows.withColumn("cycle", F.sum("slots").over(everything))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _due(source: Column, turn: Column) -> Column:
    """Block ``turn`` of a source with its release and deadline; null if the source has no such block."""
    release = F.call_function("div", turn * source["cycle"], source["slots"])
    deadline = F.call_function("div", (turn + 1) * source["cycle"] + source["slots"] - 1, source["slots"])
    block = F.struct(deadline.alias("deadline"), source["source"].alias("source"), release.alias("release"), turn.alias("turn"))
    return F.when(turn < source["blocks"], block)


def schedule(shared: DataFrame) -> DataFrame:
    """``(source, turn, release, deadline, slot, place)`` for each block: the slot that it is served in, and its place among all blocks.

    ``shared`` has the ``blocks`` of each source beside its ``slots`` of a ``cycle``.
    Slots stay free where nothing is released, which only happens once a source has run out.
    """
    sources = shared.where("blocks > 0").select(F.struct("source", "slots", "cycle", F.col("blocks").cast("long").alias("blocks")).alias("s"))
    queue = sources.agg(F.array_sort(F.collect_list("s")).alias("sources"), F.sum("s.blocks").alias("total")).where("total > 0")

    def serve(state: Column, _: Column) -> Column:
        """Give the next slot to the released block with the earliest deadline or, if there is none, to the next one released."""
        now, waiting = state["now"], state["waiting"]
        released = F.array_min(F.filter(waiting, lambda block: block["release"] <= now))
        coming = F.transform(waiting, lambda block: F.when(block.isNotNull(), F.struct(block["release"], block.alias("block"))))

        def replace(block: Column) -> Column:
            slot = F.greatest(now, block["release"])
            following = F.zip_with("sources", waiting, lambda s, other: F.when(s["source"] == block["source"], _due(s, block["turn"] + 1)).otherwise(other))
            served = F.array(F.struct(slot.alias("slot"), block.alias("block")))
            return F.struct((slot + 1).alias("now"), following.alias("waiting"), F.concat(state["served"], served).alias("served"))

        return _with(F.coalesce(released, F.array_min(coming)["block"]), replace)

    served_type = "array<struct<slot: bigint, block: struct<deadline: bigint, source: string, release: bigint, turn: bigint>>>"

    def serve_many(state: Column, first: Column) -> Column:
        """Serve ``AT_ONCE`` blocks into a list of their own, as each addition copies its list."""
        turns = F.sequence(first, F.least(first + AT_ONCE - 1, F.col("total")))
        start = F.struct(state["now"], state["waiting"], F.expr(f"cast(array() as {served_type})").alias("served"))
        return F.aggregate(turns, start, serve, lambda end: F.struct(end["now"], end["waiting"], F.concat(state["lists"], F.array(end["served"])).alias("lists")))

    one = F.lit(1).cast("long")
    waiting = F.transform("sources", lambda s: _due(s, one - 1))
    start = F.struct((one - 1).alias("now"), waiting.alias("waiting"), F.expr(f"cast(array() as array<{served_type}>)").alias("lists"))
    served = F.aggregate(F.sequence(one, "total", F.lit(AT_ONCE).cast("long")), start, serve_many, lambda end: F.flatten(end["lists"]))
    rows = queue.select(F.posexplode(served).alias("place", "served"))
    return rows.select("served.block.source", "served.block.turn", "served.block.release", "served.block.deadline", "served.slot", F.col("place").cast("long"))


def interleave(documents: DataFrame, weights: DataFrame, slots: int = SLOTS, stretch: int = STRETCH) -> DataFrame:
    """All documents with the number of their block in its source, its release, deadline and slot, and their own position in the mixture (``_block``, ``_release``, ``_deadline``, ``_slot``, ``_position``).

    ``weights`` has ``source`` and ``weight``; sources that it lacks get the
    least possible share.  A null source counts as the source ``''``.
    Documents of a source are taken in an order that their ids fix.  Positions
    ascend with the mixture and are distinct, but not gapless.
    """
    own = documents.columns
    rows = documents.withColumns({"_source": _source(documents), "_order": F.xxhash64("doc_id")})
    rows = rows.withColumn("_part", F.shiftrightunsigned("_order", 64 - PARTS.bit_length() + 1))
    parts = rows.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_source", "_part", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    counts = parts.groupBy(F.col("_source").alias("source")).agg(F.sum("_n").alias("documents"))
    # A row for each source is all there is in this window.
    size = F.ceil(F.sum("documents").over(Window.partitionBy()) / slots)
    counts = counts.withColumn("size", size).withColumn("blocks", F.ceil(F.col("documents") / F.col("size")))
    plan = schedule(shares(counts.join(weights, "source", "left").select("source", "weight")).join(counts, "source"))
    plan = plan.select(F.col("source").alias("_source"), F.col("turn").alias("_block"), *[F.col(c).alias(f"_{c}") for c in ("release", "deadline", "slot", "place")])

    within = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id")
    rows = rows.withColumn("_row", F.row_number().over(within))
    parts = parts.join(counts.select(F.col("source").alias("_source"), F.col("size").alias("_size")), "_source")
    rows = rows.join(parts, ["_source", "_part"]).withColumn("_index", F.col("_before") + F.col("_row") - 1)
    rows = rows.withColumn("_block", F.floor(F.col("_index") / F.col("_size"))).join(plan, ["_source", "_block"])
    first = F.col("_place") - F.col("_place") % stretch
    position = first * F.col("_size") + F.col("_index") % F.col("_size") * stretch + F.col("_place") % stretch
    return rows.select(*[F.col(f"`{c}`") for c in own], "_block", "_release", "_deadline", "_slot", position.alias("_position"))


def in_mixture_order(documents: DataFrame, weights: DataFrame, position: str | None = None) -> DataFrame:
    """The documents, unchanged, in the order of the mixture: each file written from them holds a stretch of it.

    Readers may take files in any order.  The column ``position``, if named, is
    added and says where each document belongs.
    """
    ordered = interleave(documents, weights).repartitionByRange("_position").sortWithinPartitions("_position")
    added = [F.col("_position").alias(position)] if position else []
    return ordered.select(*[F.col(f"`{c}`") for c in documents.columns if c != position], *added)
