"""A count-min sketch that tells keys seen once from keys that may repeat.

Each task sketches its own keys as the sorted cells it touched, once or more
often. Cells are summed by slice, so no task holds more than its slices and
merging grows with the data, not with the number of tasks times the width.
What remains for the readers is one bit a cell: was it hit at least twice.
Its size is fixed (32 MB by default), so it can be broadcast whatever the
input. Counts can only be too high: a key that occurs twice is never missed;
a fuller sketch merely lets more single keys through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilecast.llm.arrays import mix

DEPTH = 2
SLICES = 64
_FLUSH = 1 << 21


class RepeatSketch:
    """The merged sketch: for each of its rows, a bit for every cell hit more than once."""

    def __init__(self, bits: np.ndarray, log2_cells: int):
        self.bits, self.log2_cells = bits, log2_cells

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that occurred once at most."""
        found = np.ones(len(keys), bool)
        for row in range(DEPTH):
            cells = _cells(keys, row, self.log2_cells)
            found &= (self.bits[row][cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _cells(keys: np.ndarray, row: int, log2_cells: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D * (row + 1) % 2**64)) >> np.uint64(64 - log2_cells)).astype(np.int64)


def repeat_sketch(
    frame: DataFrame, keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]], log2_cells: int = 27
) -> RepeatSketch:
    """Sketch the 64-bit keys that `keys` finds in the batches of `frame`."""
    width = (1 << log2_cells) // SLICES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            all_keys = np.concatenate(held)
            for row in range(DEPTH):
                cells, counts = np.unique(_cells(all_keys, row, log2_cells), return_counts=True)
                cuts = np.searchsorted(cells, np.arange(1, SLICES) * width)
                parts = zip(np.split(cells % width, cuts), np.split(counts > 1, cuts))
                rows = [
                    (row * SLICES + k, c.astype(np.uint32).tobytes(), np.packbits(many).tobytes())
                    for k, (c, many) in enumerate(parts)
                    if len(c)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["slice", "cells", "many"],
                )

        held: list[np.ndarray] = []
        for batch in batches:
            for found in keys(batch):
                held.append(found)
                if sum(map(len, held)) > _FLUSH:
                    yield from flush()
                    held.clear()
        if any(map(len, held)):
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells, many in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.frombuffer(cells, np.uint32)
                hits = 1 + np.unpackbits(np.frombuffer(many, np.uint8), count=len(at))
                total = counts.setdefault(k, np.zeros(width, np.uint8))
                total[at] = np.minimum(total[at] + hits, 2)
        for k, total in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary())],
                ["slice", "bits"],
            )

    merged = (
        frame.mapInArrow(sketch, "slice int, cells binary, many binary")
        .repartition(DEPTH * SLICES // 4, "slice")
        .mapInArrow(merge, "slice int, bits binary")
    )
    bits = np.zeros((DEPTH * SLICES, width // 8), np.uint8)
    for k, row in merged.collect():  # DEPTH * 2**log2_cells / 8 bytes in all
        bits[k] = np.frombuffer(row, np.uint8)
    return RepeatSketch(bits.reshape(DEPTH, -1), log2_cells)
