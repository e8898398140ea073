"""Near copies found by circulant MinHash.

A permutation spreads the shingles of a text over the ring of 64-bit numbers.  A second
one, shifted around the ring by one place for each coordinate, gives the whole signature:
its smallest values.  Texts whose signatures agree in a whole band meet, and the links
between them are confirmed on their full shingle sets.

Forty bands of five coordinates miss a pair at a similarity of 0.8 once in seven million
cases, and closer pairs more rarely still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedledger.llm.shingle_join import (POSTING, Similarity, leader_pairs, link_texts, open_crowds, rare_first_links,
                                         suffix_filter, verify)
from seedledger.llm.shingles import shingle_sets
from seedledger.llm.storage import stored
from seedledger.operators.components import components

BANDS, BAND_ROWS = 40, 5
# Shingles that are permuted for all coordinates at once.
AT_ONCE = 256
_SPREAD, _FIRST, _SECOND, _JOIN = (np.uint64(c) for c in (
    0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15))
_HALF = np.uint64(32)


def _permuted(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A one-to-one mapping of the 64-bit numbers (for odd factors)."""
    x = x * factor
    x ^= x >> _HALF
    return x


def signature(shingles: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The smallest value of a set of shingles under each shift of the second permutation."""
    spread, shifts = _permuted(shingles, _SPREAD), np.arange(size, dtype=np.uint64)
    best = np.full(size, np.iinfo(np.uint64).max)
    for i in range(0, len(spread), AT_ONCE):
        moved = _permuted(spread[i:i + AT_ONCE, None] + shifts, _FIRST)
        moved *= _SECOND
        np.minimum(best, moved.min(axis=0), out=best)
    return best


def band_keys(values: np.ndarray) -> np.ndarray:
    """One number for each band of a signature, different for each band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_ROWS).T:
        keys = _permuted(keys ^ column, _JOIN)
    return keys


def _post_bands(rule: Similarity):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, sizes = [np.zeros(0, np.uint64)], [], []
            for doc_id, (_, shingles) in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), rule.words)):
                if len(shingles):
                    keys.append(band_keys(signature(shingles)))
                    ids.append(doc_id)
                    sizes.append(len(shingles))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), BANDS)),
                 pa.array(np.repeat(np.array(sizes, np.int32), BANDS)), pa.array(np.zeros(BANDS * len(ids), np.int32))],
                names=["shingle", "doc_id", "size", "at"])

    return post


def banded_links(texts: DataFrame, sizes: DataFrame, described: DataFrame, rule: Similarity) -> DataFrame:
    """All links between ``texts`` that components need, found through the bands.

    Texts that meet are compared with a few of their number.  Where that leaves a crowded
    band in several components, as with texts that share a long passage, comparing all its
    pairs would grow with the square of the crowd.  Those texts are joined through their
    rarest shingles instead, which tell them apart.
    """
    pairs, crowds = leader_pairs(texts.mapInArrow(_post_bands(rule), POSTING), rule)
    links = stored(verify(stored(suffix_filter(pairs, sizes, rule)), texts, rule))
    unsettled = stored(open_crowds(crowds, components(links)).select("doc_id").distinct())
    if unsettled.isEmpty():
        return links
    rest = stored(texts.join(unsettled, "doc_id", "left_semi"))
    return links.unionByName(rare_first_links(rest, sizes, described, rule))


def near_copies(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  The component is
    the smallest id that a document reaches through links, and the document with this id is
    kept.  Null texts and texts without words link with nothing and are kept.  Repeated rows
    are exact copies that share their id, so all of them are kept; different texts with one
    id are compared like any others.  Documents without an id join the component of their
    exact copies, and are kept only without one.  An empty table gives an empty result.
    """
    return link_texts(docs, rule, banded_links).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
