"""Search for benchmark items inside documents, however long, so that they can be kept out of training.

An item counts as contained when at least 75 % of its distinct five-word shingles are in the
document.  Items are partitioned by size, and each partition has MinHash signatures just long
enough that a document which contains an item can't lack the whole signature: one value more than
a quarter of the partition's largest size.  So no contained item is missed.  Candidates come from a
join on all shingles of the items, and their common shingles are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.near_duplicates import shingle_sets
from roadflow.llm.storage import saved, with_python_workers
from roadflow.llm.textbytes import text_batches

CONTAINED_PERCENT = 75
FILTER_BITS = 1 << 26


def _signature_length(size: np.ndarray) -> np.ndarray:
    """By size partition, whose upper bounds are the powers of two."""
    upper = 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)
    return upper * (100 - CONTAINED_PERCENT) // 100 + 1


def _item_shingles(benchmark: DataFrame) -> DataFrame:
    """The shingles of each item, its number of them, and which make up its signature."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_batches(batch.column(1)):
                hashes, rows = shingle_sets(group)  # smallest hash first in each text
                starts = np.searchsorted(rows, np.arange(len(group) + 1))
                sizes = np.diff(starts)
                signs = np.arange(len(rows)) - starts[rows] < _signature_length(sizes)[rows]
                items = batch.column(0).take(pa.array(rows + group.first_row))
                columns = [items, pa.array(hashes.view(np.int64)), pa.array(sizes[rows]), pa.array(signs)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "shingle", "n_item", "signs"])

    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(shingles, "item_id long, shingle long, n_item long, signs boolean").distinct()


def _filter_of(items: DataFrame) -> np.ndarray:
    """The places of all item shingles in a filter of fixed size, 8 MB."""
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    place = F.shiftrightunsigned("shingle", 38)
    by_byte = items.select(F.shiftright(place, 3).alias("byte"), F.lit(1).alias("one"), place.bitwiseAND(7).alias("bit")).distinct()
    for row in by_byte.groupBy("byte").agg(F.sum(F.expr("shiftleft(one, cast(bit as int))")).alias("bits")).toLocalIterator():
        bits[row["byte"]] = row["bits"]
    return bits


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item that it contains: ``doc_id, item_id, n_item, n_common``.

    ``n_item`` counts the item's distinct shingles and ``n_common`` those also in the document.
    A-Z count as a-z.  An item of under five words is only found in documents with exactly its
    words.  Null and empty texts and rows without an id contain nothing and are in nothing;
    repeated rows count once; if either table is empty, so is the result.
    """
    with_python_workers(docs.sparkSession)
    items = saved(_item_shingles(benchmark.where("item_id is not null")), "item-shingles")
    known = docs.sparkSession.sparkContext.broadcast(_filter_of(items))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_batches(batch.column(1)):
                hashes, rows = shingle_sets(group)
                place = hashes >> np.uint64(38)
                hit = (known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                ids = batch.column(0).take(pa.array(rows[hit] + group.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[hit].view(np.int64))], names=["doc_id", "shingle"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.mapInArrow(hits, "doc_id long, shingle long").join(items, "shingle")
    common = found.groupBy("doc_id", "item_id", "n_item").agg(F.count_distinct("shingle").alias("n_common"), F.max("signs").alias("signed"))
    return common.where(F.col("signed") & (100 * F.col("n_common") >= CONTAINED_PERCENT * F.col("n_item"))).drop("signed")
