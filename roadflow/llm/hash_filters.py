"""Bloom filters of the hashes in a corpus: one for hashes seen at all, one for those seen again.

The filters have a fixed size, whatever the corpus, so they can be sent to every task.  They only
ever let too much through: each operator that uses them compares exactly what they let pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import saved
from roadflow.llm.textbytes import mix

SLICES = 1024
SLICE_BITS = 1 << 18
PROBES = 3
SLICES_AT_ONCE = 128


class Filters(NamedTuple):
    """Packed bits by slice; each filter has ``SLICES * SLICE_BITS`` bits, 32 MB."""

    once: np.ndarray
    twice: np.ndarray


def _place(hashes: np.ndarray, probe: int) -> np.ndarray:
    return mix(hashes + np.uint64(probe + 1)) % np.uint64(SLICE_BITS)


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter knows each hash; a few unknown ones pass as well."""
    found = np.arange(len(hashes))
    for probe in range(PROBES):
        some = hashes[found]
        place = _place(some, probe)
        bit = bits[some >> np.uint64(54), place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1
        found = found[bit == 1]
    out = np.zeros(len(hashes), dtype=bool)
    out[found] = True
    return out


def filter_slices(docs: DataFrame, hashes_of: Callable[[pa.Array], Iterable[np.ndarray]]) -> DataFrame:
    """The filters of all hashes that ``hashes_of`` finds in the column ``text`` of ``docs``, written with a row for each slice."""

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [h for b in batches for h in hashes_of(b.column(0))]
        hashes, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
        hashes = np.sort(np.concatenate([hashes, hashes[times > 1]]))  # a hash that this task saw again goes out twice
        part = (hashes >> np.uint64(54)).astype(np.int32)
        slices, starts = np.unique(part, return_index=True)
        packed = [x.tobytes() for x in np.split(hashes, starts[1:])] if len(slices) else []
        yield pa.RecordBatch.from_arrays([pa.array(slices), pa.array(packed, pa.binary())], names=["slice", "hashes"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part not in filters:
                    filters[part] = (np.zeros(SLICE_BITS, dtype=bool), np.zeros(SLICE_BITS, dtype=bool))
                once, twice = filters[part]
                hashes = np.frombuffer(packed, dtype=np.uint64)
                again = np.zeros(len(hashes), dtype=bool)
                again[1:] = hashes[1:] == hashes[:-1]
                places = np.stack([_place(hashes, probe) for probe in range(PROBES)])
                twice[places[:, again | once[places].all(axis=0)]] = True
                once[places] = True
        columns = [[np.packbits(pair[i]).tobytes() for pair in filters.values()] for i in range(2)]
        arrays = [pa.array(list(filters), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
        yield pa.RecordBatch.from_arrays(arrays, names=["slice", "once", "twice"])

    hashed = docs.select(F.col("text").cast("string")).mapInArrow(by_slice, "slice int, hashes binary")
    return saved(hashed.repartition("slice").mapInArrow(fill, "slice int, once binary, twice binary"), "hash-filters")


def filter_bits(slices: DataFrame, name: str) -> np.ndarray:
    """The filter ``once`` or ``twice`` of ``slices``, fetched in parts of 4 MB, so that little more than the filter itself is held."""
    bits = np.zeros((SLICES, SLICE_BITS // 8), dtype=np.uint8)
    for first in range(0, SLICES, SLICES_AT_ONCE):
        for row in slices.where(F.col("slice").between(first, first + SLICES_AT_ONCE - 1)).select("slice", name).collect():
            bits[row["slice"]] = np.frombuffer(row[name], dtype=np.uint8)
    return bits
