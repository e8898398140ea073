"""Mixing sources to target weights.

Each source gets a share of the word budget.  A document of a source whose target
is r times its size is taken floor(r) times, and once more with a probability:
the fraction of r.  The fractions are rounded by the pivotal method: two documents
at a time exchange probability, weighted by their size, until one of them is in or
out.  The words taken stay constant through every exchange, so a source misses its
target by no more than its last open document.  Where that one is long, smaller documents
of the source are opened again to make up for it.

Documents are settled in blocks; each block leaves at most one open document, and
those meet in blocks again, so the work is a reduction tree with one small shuffle
a level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedledger.llm.storage import checkpointed

# Documents settled together in one block, on average.
BLOCK = 512
MOST_COPIES = 3
# Share of its target by which a source may miss it without a correction.
TOLERANCE = 0.01
WORD = r"[^\x20\x09-\x0D]+"

_ITEM = "struct<size:bigint,doc_id:bigint,n:bigint,extra:bigint,p:double>"


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``: how many words each source shall give.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  The
    budget is the sum of all sizes.  No target exceeds ``most_copies`` times its
    source; what is cut off goes to the others by weight.  Sources are filled in
    the order in which they reach their limit, so one running sum finds the level
    at which the others stand.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    before = (Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.col("level") * F.col("weight") >= limit
    return (sources.withColumn("level", budget / weight)
            .withColumn("rest", F.max(F.when(~full, F.col("level"))).over(every))
            .withColumn("target", F.when(full, limit).otherwise(F.col("rest") * F.col("weight")))
            .drop("level", "rest"))


def _draw(seed: int, *of: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _with_p(item: Column, p: Column) -> Column:
    """The item with another probability, put to 0 or 1 where rounding errors keep it off."""
    exact = F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)
    return F.struct(*[item[f].alias(f) for f in ("size", "doc_id", "n", "extra")], exact.alias("p"))


def _exchange(a: Column, b: Column, seed: int) -> Column:
    """Moves words between two open items until one is in or out; both, as an array."""
    to_a = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    to_b = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    chance = _draw(seed, a["doc_id"], a["size"], b["doc_id"], b["size"])
    words = F.when(chance * (to_a + to_b) < to_b, to_a).otherwise(-to_b)
    return F.array(_with_p(a, a["p"] + words / a["size"]), _with_p(b, b["p"] - words / b["size"]))


def _settle(items: Column, seed: int) -> Column:
    """Pivotal rounding of an array of items, the largest first.

    Returns all items; at most one of them, the last, is still open.
    """
    def meet(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        pair = F.sort_array(F.transform(_exchange(last, new, seed), lambda x: F.struct(
            (~x["p"].isin(0.0, 1.0)).alias("open"), x.alias("item"))))
        met = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.transform(pair, lambda x: x["item"]))
        return F.when(last["p"].isin(0.0, 1.0) | last.isNull(), F.concat(done, F.array(new))).otherwise(met)

    return F.aggregate(F.sort_array(items, asc=False), F.array().cast(f"array<{_ITEM}>"), meet)


def round_fractions(items: DataFrame, seed: int, block: int = BLOCK) -> DataFrame:
    """Settles all items per source: ``extra`` grows by one for those that are in.

    Every level deals the open items of a source to blocks, keeps the settled ones
    and passes on one open item a block, until a source has one block.  Its last
    open item is drawn by its probability.
    """
    is_open = ~F.col("p").isin(0.0, 1.0)
    settled, items = items.where(~is_open), items.where(is_open)
    most = items.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    done = False
    while not done:
        most = math.ceil(most / block)
        done = most == 1
        spot = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(most))
        level = checkpointed(items.groupBy("source", spot.alias("spot"))
                             .agg(F.collect_list(F.struct("size", "doc_id", "n", "extra", "p")).alias("items"))
                             .select("source", F.inline(_settle(F.col("items"), seed))))
        settled = settled.unionByName(level.where(~is_open))
        items = level.where(is_open)
    last = items.withColumn("p", (_draw(seed, F.col("doc_id"), F.col("size")) < F.col("p")).cast("double"))
    return (settled.unionByName(last)
            .select("source", "doc_id", "size", "n", (F.col("extra") + F.col("p").cast("long")).alias("extra")))


def close_gaps(items: DataFrame, sources: DataFrame, seed: int, most_copies: int = MOST_COPIES) -> DataFrame:
    """Brings sources nearer to their targets after the first rounding.

    The documents of at most half the missing (or surplus) size are opened again, each with
    the same small probability of one copy more (or less), and settled as before.  So the
    gap at least halves each time, until it is within ``TOLERANCE`` or no document fits it.
    ``sources`` has ``of_source``, ``ratio`` and ``target``.
    """
    same = F.col("source").eqNullSafe(F.col("of_source"))
    copies = F.col("n") * F.floor("ratio") + F.col("extra")
    while True:
        seed, items = seed + 1, checkpointed(items)
        known = items.join(sources, same).select(*items.columns, "target", copies.alias("copies"))
        gaps = (known.groupBy("source", "target").agg((F.col("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
                .where(F.abs("gap") > TOLERANCE * F.col("target")).select(F.col("source").alias("gap_source"), "gap"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap") / 2) & F.when(
            F.col("gap") > 0, F.col("copies") < most_copies * F.col("n")).otherwise(F.col("copies") > 0)
        near = known.join(gaps, F.col("source").eqNullSafe(F.col("gap_source")), "left").withColumn("fits", F.coalesce(fits, F.lit(False)))
        moved = checkpointed(near.where("fits").groupBy(F.col("source").alias("open_source"))
                             .agg(F.sum("size").alias("open_size")))
        if moved.isEmpty():
            return items
        chance = F.least(F.abs("gap") / F.col("open_size"), F.lit(1.0))
        opened = near.join(moved, F.col("source").eqNullSafe(F.col("open_source")), "left").select(
            "source", "doc_id", "size", "n",
            (F.col("extra") - (F.col("fits") & (F.col("gap") < 0)).cast("long")).alias("extra"),
            F.when(~F.col("fits"), 0.0).when(F.col("gap") > 0, chance).otherwise(1 - chance).alias("p"))
        items = round_fractions(opened, seed)


def plan_mix(docs: DataFrame, weights: tuple[float, ...], seed: int = 0,
             most_copies: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  The result has one row for
    each different ``source``, ``doc_id`` and ``size`` (words), with ``n``, the
    number of such rows, ``copies``, how often they are taken together, and the
    ``source_size`` and ``target`` of the source.  Null texts have no words and are
    taken no more often than the whole part of their source's ratio.  Null sources
    form one source, null ids are told apart by size only, and an empty table gives
    an empty plan.  The same rows give the same plan.
    """
    sized = docs.select("source", F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("size"))
    rows = checkpointed(sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("n")))
    sources = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = share_budget(cycle_weights(sources, weights), most_copies)
    sources = checkpointed(
        sources.withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    named = sources.withColumnRenamed("source", "of_source")
    parts = F.col("n") * (F.col("ratio") - F.floor("ratio"))
    items = rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "source", "doc_id", "size", "n", F.floor(parts).alias("extra"),
        F.when(F.col("size") > 0, parts - F.floor(parts)).otherwise(0.0).alias("p"))
    rounded = close_gaps(round_fractions(items, seed), named, seed, most_copies)
    return rounded.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "source", "doc_id", "size", "n", (F.col("n") * F.floor("ratio") + F.col("extra")).alias("copies"),
        "source_size", "target")


def copies_of_row(place: Column) -> Column:
    """Copies of the row at ``place`` (from 1) among ``n`` rows that share ``copies``."""
    return F.floor(F.col("copies") / F.col("n")) + (place <= F.col("copies") % F.col("n")).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...], seed: int = 0) -> DataFrame:
    """The documents of the mix with their own columns, repeated as often as taken."""
    plan = plan_mix(docs, weights, seed).select("n", "copies", F.struct("source", "doc_id", "size").alias("key"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.struct(
        "source", F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("size")).alias("of"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row.text")))
    taken = keyed.join(plan.where("copies > 0"), F.col("of") == F.col("key")).withColumn("place", place)
    return (taken.select("row", F.explode(F.array_repeat(F.lit(1), copies_of_row(F.col("place")).cast("int"))))
            .select("row.*"))
