"""Finding passages of benchmark items in training documents.

Items are cut into windows of consecutive words.  The windows are searched in
whole documents with Wu-Manber tables (``phrases``), which skip most positions.
The tables of one block of items are broadcast; a benchmark larger than a block
is searched block by block, so their size stays bounded.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.phrases import find_phrases, search_tables
from seedledger.llm.storage import checkpointed

WINDOW = 13
# Largest text volume (UTF-8 bytes) of the items that one broadcast holds.
BLOCK_BYTES = 2 << 20

# A-Z become a-z; every ASCII character but digits and letters separates words.
_LETTERS = bytes(c if chr(c).isalnum() or c > 0x7F else 0x20 for c in bytes(range(256)).lower())

FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<long>"
_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.int64()))])


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII digits, letters and non-ASCII characters."""
    return (text or b"").translate(_LETTERS).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text is one window, an empty one none."""
    if not words:
        return []
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]


def find_items(text: bytes | None, tables: list[tuple]) -> tuple[int, list[tuple[int, int]], list[int]]:
    """Number of words, merged spans of hit words (inclusive), and the items found."""
    words = words_of(text)
    spans: list[tuple[int, int]] = []
    items = set()
    for first, end, owners in sorted(find_phrases(words, tables), key=lambda hit: hit[:2]):
        items.update(owners)
        if spans and first <= spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end - 1))
        else:
            spans.append((first, end - 1))
    return len(words), spans, sorted(items - {None})


def _finder(shared):
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_items(t.as_py(), shared.value) for t in texts], _ARROW_FOUND)

    return F.arrow_udf(find, FOUND).asNondeterministic()


def _merge_spans(spans: Column) -> Column:
    """Joins overlapping and touching spans of an array."""
    return F.aggregate(
        F.array_sort(spans), F.slice(spans, 1, 0),
        lambda done, s: F.when((F.size(done) > 0) & (s["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
                               F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                                   F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                                   F.greatest(F.try_element_at(done, F.lit(-1))["last"], s["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(s))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``row`` (all columns of the document) and ``found``.

    ``found`` holds the number of words, the spans of words that lie inside an
    occurrence of a benchmark window, and the ids of the items with such windows.
    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.  Null
    and empty texts have no words and match nothing.  An item without an id marks
    words but is not listed; repeated items count once.  An empty benchmark finds
    nothing.  Benchmarks above ``block_bytes`` are searched in several passes,
    each written to the checkpoint folder.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(volume / block_bytes))
    out = docs.select(F.struct(*docs.columns).alias("row"))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        phrases = ((w, r.item_id) for r in part.toLocalIterator() for w in windows_of(words_of(bytes(r.text)), window))
        find = _finder(spark.sparkContext.broadcast(search_tables(phrases)))
        found = out.select("*", find(F.col("row.text").cast("binary")).alias("new"))
        if block == 0:
            out = found.withColumnRenamed("new", "found")
        else:
            out = found.select("row", F.struct(
                F.col("new.n_words").alias("n_words"),
                _merge_spans(F.concat("found.spans", "new.spans")).alias("spans"),
                F.array_sort(F.array_union("found.items", "new.items")).alias("items")).alias("found"))
        if n_blocks > 1:
            out = checkpointed(out)
    return out


def n_hit(found: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contaminated(found: Column) -> Column:
    """At least a twentieth of the document's words are hit."""
    return (n_hit(found) > 0) & (20 * n_hit(found) >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_overlaps(docs, benchmark).where(~contaminated(F.col("found"))).select("row.*")
