"""Bit filters that tasks fill on their own and a streaming merge joins.

A filter is cut into segments.  Every task sends each of its segments as one row, and
the rows of a segment are merged one after the other, so no task holds more than one
segment's bits and the driver receives only the merged filter, whose size is fixed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BYTES = 1 << 17
SCHEMA = "segment int, content binary"
ARROW_SCHEMA = pa.schema([("segment", pa.int32()), ("content", pa.binary())])

Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def segments(content: np.ndarray) -> list[dict]:
    """The non-empty segments of a task's array (last axis: bytes of the filter), as rows."""
    cuts = range(0, content.shape[-1], SEGMENT_BYTES)
    parts = [(i, content[..., cut:cut + SEGMENT_BYTES]) for i, cut in enumerate(cuts)]
    return [{"segment": i, "content": zlib.compress(part.tobytes(), 1)} for i, part in parts if part.any()]


def collect_merged(rows: DataFrame, layers: int, n_bytes: int, merge: Merge) -> np.ndarray:
    """Merges the rows of ``segments`` and returns the array of ``layers`` by ``n_bytes``."""
    width = min(SEGMENT_BYTES, n_bytes)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, None
        for batch in batches:
            for segment, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(zlib.decompress(content.as_py()), np.uint8).reshape(layers, width)
                if segment != at:
                    if held is not None:
                        yield pa.RecordBatch.from_pylist([{"segment": at, "content": held.tobytes()}], ARROW_SCHEMA)
                    at, held = segment, new
                else:
                    held = merge(held, new)
        if held is not None:
            yield pa.RecordBatch.from_pylist([{"segment": at, "content": held.tobytes()}], ARROW_SCHEMA)

    merged = rows.repartition("segment").sortWithinPartitions("segment").mapInArrow(join, SCHEMA)
    out = np.zeros((layers, n_bytes), np.uint8)
    for row in merged.collect():
        start = row.segment * SEGMENT_BYTES
        out[:, start:start + width] = np.frombuffer(row.content, np.uint8).reshape(layers, width)
    return out
