"""Dropping lines that many documents share.

Two Bloom filters, one for lines seen once and one for lines seen again, tell which
lines may repeat.  Only those are shuffled, as digests, to be counted exactly and to
choose the document that keeps the line.  The filters have a fixed size; when a corpus
outgrows them more lines are counted, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm import bit_filters
from seedledger.llm.storage import stored

SPACE = b"\t\n\x0b\x0c\r "
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
MIN_LENGTH = 20
MIN_DOCUMENTS = 3
# Bytes of each filter, a power of two.
FILTER_BYTES = 1 << 24

CLEANED = "n_lines long, n_dropped long, kept string"
_ARROW_CLEANED = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())])


def line_digest(line: bytes) -> bytes | None:
    """128-bit digest of a line without outer white space and ASCII case; None for
    lines that are too short to matter."""
    key = line.strip(SPACE).lower()
    if len(key) < MIN_LENGTH or len(key) < 4 * MIN_LENGTH and len(key.translate(None, UTF8_CONTINUATION)) < MIN_LENGTH:
        return None
    return xxhash.xxh3_128_digest(key)


def digests_of(text: bytes | None) -> set[bytes]:
    return set(map(line_digest, (text or b"").split(b"\n"))) - {None}


def _bits(digests: list[bytes], n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte index and bit mask of the two filter bits of each digest."""
    at = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) % np.uint64(8 * n_bytes)
    return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8)).astype(np.uint8)


def _holds(layer: np.ndarray, index: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return ((layer[index] & mask) != 0).all(axis=1)


def _fill(n_bytes: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = filters = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            found = [d for text in batch.column(0) for d in digests_of(text.as_py())]
            digests = sorted(found)
            if not digests:
                continue
            index, mask = _bits(digests, n_bytes)
            repeat = np.array([False] + [a == b for a, b in zip(digests, digests[1:])])
            repeat |= _holds(once, index, mask)
            np.bitwise_or.at(again, index[repeat], mask[repeat])
            np.bitwise_or.at(once, index, mask)
        yield pa.RecordBatch.from_pylist(bit_filters.segments(filters), bit_filters.ARROW_SCHEMA)

    return fill


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lines seen once on both sides are seen again."""
    return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])


def repeated_filter(texts: DataFrame, n_bytes: int = FILTER_BYTES) -> np.ndarray:
    """The filter of lines that two or more documents may share."""
    return bit_filters.collect_merged(texts.mapInArrow(_fill(n_bytes), bit_filters.SCHEMA), 2, n_bytes, _merge)[1]


def _suspects(shared):
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            digests = list(digests_of(text.as_py()))
            held = _holds(shared.value, *_bits(digests, len(shared.value))) if digests else ()
            out.append([d for d, h in zip(digests, held) if h])
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(find, "array<binary>").asNondeterministic()


def lines_to_drop(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``id`` and ``lines``: the digests of the lines that a document loses.

    Lines of ``MIN_DOCUMENTS`` or more documents stay only in the one with the
    largest id.
    """
    texts = docs.select("doc_id", F.make_valid_utf8("text").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(texts.select("text"), filter_bytes))
    suspects = stored(texts.select("doc_id", F.explode(_suspects(shared)("text")).alias("line")))
    repeated = (suspects.groupBy(F.col("line").alias("of")).agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= MIN_DOCUMENTS))
    lost = suspects.join(repeated, (F.col("line") == F.col("of")) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return stored(lost.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines")))


def clean_text(text: bytes | None, drop: list[bytes] | None) -> tuple[int, int, str]:
    """Number of lines, of dropped lines, and the remaining text."""
    lines = (text or b"").split(b"\n")
    if not drop:
        return len(lines), 0, (text or b"").decode()
    gone = set(drop)
    kept = [line for line in lines if line_digest(line) not in gone]
    return len(lines), len(lines) - len(kept), b"\n".join(kept).decode()


def _clean_batch(texts: pa.Array, drops: pa.Array) -> pa.Array:
    return pa.array([clean_text(t.as_py(), d.as_py()) for t, d in zip(texts, drops)], _ARROW_CLEANED)


def cleaned(text: Column, lines: Column) -> Column:
    return F.arrow_udf(_clean_batch, CLEANED).asNondeterministic()(F.make_valid_utf8(text).cast("binary"), lines)


def dedup_lines(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per document: ``row`` (all its columns) and ``clean`` (``n_lines``,
    ``n_dropped``, ``kept``).

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts are one empty line.
    Repeated rows count as documents of their own and are cleaned alike.  Documents
    without an id lose their repeated lines unless no holder has one.  Bytes that are not
    UTF-8 become replacement characters.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(lines_to_drop(docs, filter_bytes), F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("row", cleaned(F.col("row.text"), F.col("lines")).alias("clean"))
