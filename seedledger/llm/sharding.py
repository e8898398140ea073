"""Dealing documents to shards of bounded size by extendible hashing.

A document's place is a string of hash bits.  A shard is a prefix of that string:
it starts with few bits, and only where its documents exceed the byte limit is it
split on one more bit.  The directory is found from byte sums per prefix, so the
texts themselves are not moved to find it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.storage import stored

# Text bytes of a shard.
SHARD_BYTES = 32 << 20
# Hash bits of a row: half from its key, half from its position in the table.
HALF = 31
BITS = 2 * HALF
# The directory starts this many bits above, and reaches this many bits below, the
# depth at which evenly dealt documents fill a shard.
BITS_ABOVE = 4
BITS_BELOW = 3
# Further bits looked at in one round where buckets are still too large.
ROUND_BITS = 8


def place_of(key: Column) -> Column:
    """The hash bits of a row.

    Rows with different keys are told apart by the first half.  The second half is
    only reached when the rows of one key exceed a shard.
    """
    half = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << HALF))
    return half(key) * (1 << HALF) + half(F.monotonically_increasing_id())


def _cut(bits: Column, off: Column | int) -> Column:
    return F.call_function("shiftright", bits, off if isinstance(off, Column) else F.lit(off))


def split_buckets(cells: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """How many bits name the shard of each directory cell of ``depth`` bits.

    ``cells`` has ``cell``, ``n_bytes`` and ``n_rows``.  Buckets begin at ``start``
    bits; one that exceeds the limit is split on another bit, unless it holds a
    single row.  ``bits`` is null where even the cell is too large.
    """
    bucket = _cut(F.col("cell"), F.lit(depth) - F.col("bits"))
    spread = cells.withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(depth)))).withColumn("bucket", bucket)
    sums = spread.groupBy("bits", "bucket").agg(F.sum("n_bytes").alias("total"), F.sum("n_rows").alias("count"))
    fits = (F.col("total") <= limit) | (F.col("count") == 1)
    return (spread.join(sums, ["bits", "bucket"]).groupBy("cell")
            .agg(F.min(F.when(fits, F.col("bits"))).alias("bits")))


def build_directory(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The directory as (depth, cells), one entry a round.

    ``rows`` has ``place`` and ``n_bytes``.  The first round covers all rows.  Each
    further round covers only the cells that the last one left too large.  Cells
    are stored in the checkpoint folder.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    even = math.ceil(math.log2(max(1.0, total / limit)))
    start, depth = max(0, even - BITS_ABOVE), min(BITS, even + BITS_BELOW)
    directory = []
    while True:
        sums = (rows.groupBy(_cut(F.col("place"), BITS - depth).alias("cell"))
                .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")))
        cells = stored(split_buckets(stored(sums), start, depth, limit))
        directory.append((depth, cells))
        large = cells.where("bits is null").select("cell")
        if depth == BITS or large.isEmpty():
            return directory
        rows = rows.join(large, _cut(F.col("place"), BITS - depth) == F.col("cell"), "left_semi")
        start, depth = depth + 1, min(BITS, depth + ROUND_BITS)


def look_up(rows: DataFrame, directory: list[tuple[int, DataFrame]]) -> DataFrame:
    """``rows`` with ``shard``, the bits that name it (empty if there is one shard).

    Spark broadcasts a directory whose stored size is below its threshold, and
    joins by the cell beyond it.
    """
    bits = F.lit(None).cast("int")
    for i, (depth, cells) in enumerate(directory):
        cells = cells.select(F.col("cell").alias(f"cell{i}"), F.col("bits").alias(f"bits{i}"))
        rows = rows.join(cells, _cut(F.col("place"), BITS - depth) == F.col(f"cell{i}"), "left")
        bits = F.coalesce(bits, F.col(f"bits{i}"))
    bits = F.coalesce(bits, F.lit(BITS))
    name = F.when(bits == 0, "").otherwise(F.lpad(F.bin(_cut(F.col("place"), F.lit(BITS) - bits)), bits, F.lit("0")))
    return rows.withColumn("shard", name)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``n_bytes`` and ``shard``.

    ``docs`` needs ``doc_id`` and ``text``; the bytes are those of the UTF-8 text,
    0 for null.  No shard exceeds ``limit`` unless it is a single document.  Null
    and repeated ids are dealt by position in the table once they fill a shard, so
    ``docs`` must give its rows in the same order each time it is read, as stored
    tables do.  An empty table gives an empty result.
    """
    placed = docs.select(F.struct(*docs.columns).alias("row"), place_of(F.col("doc_id")).alias("place"),
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    directory = build_directory(placed.select("place", "n_bytes"), limit)
    return look_up(placed, directory).select("row", "n_bytes", "shard")


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with their own columns and ``shard`` (which replaces a column
    of that name)."""
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    return assign_shards(docs, limit).select(*own, "shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard under ``path``, which must not exist yet."""
    named = sharded.withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
