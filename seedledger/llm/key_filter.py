"""A Bloom filter of keys, which spares rows without a partner the shuffle of a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedledger.llm.bit_filters import ARROW_SCHEMA, SCHEMA, collect_merged, segments

FILTER_BYTES = 1 << 20


def _places(hashes: pa.Array) -> np.ndarray:
    """The two bits of each 64-bit hash."""
    return hashes.to_numpy().view(np.uint32).reshape(-1, 2) % np.uint32(8 * FILTER_BYTES)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(8 * FILTER_BYTES, bool)
    for batch in batches:
        bits[_places(batch.column(0))] = True
    yield pa.RecordBatch.from_pylist(segments(np.packbits(bits, bitorder="little")), ARROW_SCHEMA)


def may_hold(hashes: DataFrame):
    """A function of a column of hashes, false only where the one column of ``hashes`` lacks them.

    Rows that it rules out need not be shuffled to be joined.  The filter has a fixed size;
    with far more hashes it rules out fewer rows.
    """
    shared = hashes.sparkSession.sparkContext.broadcast(
        collect_merged(hashes.mapInArrow(_mark, SCHEMA), 1, FILTER_BYTES, np.bitwise_or)[0])

    def held(column: pa.Array) -> pa.Array:
        at = _places(column)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1))

    return F.arrow_udf(held, "boolean").asNondeterministic()
