"""Removal of passages that repeat across a corpus, exact to the word.

Every text is cut into blocks of ten words, side by side, and an index holds the blocks of the
whole corpus.  All runs of ten words, at every word, are then looked up in it.  A passage of 20
words always covers a whole block, so wherever one repeats, a run hits a block from another place.

Each hit is extended to all windows of 20 words around it.  A window that also starts earlier in
the corpus is a repeat, and every word in such a window goes, so overlapping windows merge into
maximal repeats.  Only windows around hits are compared across the corpus.  They travel as
hashes in compressed blocks rather than as rows, and one that occurs often within one task
leaves it only once.

The index is a pair of filters of fixed size.  A corpus too large for them sends more windows to
the comparison, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.hash_filters import Filters, filter_bits, filter_slices, has
from roadflow.llm.storage import with_python_workers
from roadflow.llm.textbytes import TextBatch, mix, text_batches, whole_windows, windows

WINDOW_WORDS = 20
BUCKET_BYTES = 8 << 20
MIN_BUCKETS = 64
WINDOWS_AT_ONCE = 1 << 21


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of integers, each as differences and byte by byte, which compresses well."""
    planes = []
    for column in columns:
        steps = np.diff(column.astype(np.uint64), prepend=np.uint64(0))
        planes.append(steps.view(np.uint8).reshape(-1, 8).T.tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    steps = np.ascontiguousarray(raw.reshape(columns, 8, -1).transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return np.cumsum(steps, axis=1, dtype=np.uint64)


def _later(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sets of row numbers: the first place of each hash, and all places after it."""
    order = np.lexsort((at, docs, hashes))
    h, d, a = hashes[order], docs[order], at[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(h) else np.zeros(0, np.int64)
    return order[new], order[(d != d[first]) | (a != a[first])]


def _blocks(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The rows of ``columns`` packed by ``key``."""
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    for k, rows in zip(keys.tolist(), np.split(order, starts[1:])):
        yield k, _pack(*(c[rows] for c in columns))


def _part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _starts_block(group: TextBatch, size: int) -> np.ndarray:
    """Whether a block of ``size`` words starts at each word from which a run of that length exists."""
    n = max(0, len(group.starts) - size + 1)
    at = np.arange(n) - group.first_word[group.word_row()[:n]]
    return at % size == 0


def _block_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for group in text_batches(texts):
        yield windows(group.word_hashes(), size)[_starts_block(group, size) & whole_windows(group, size)]


def _around_hits(group: TextBatch, words: np.ndarray, index: Filters, size: int, window: int) -> np.ndarray:
    """Whether the window from each word on covers a run that is a block at another place."""
    runs, block = windows(words, size), _starts_block(group, size)
    hits = np.zeros(len(runs), dtype=bool)
    hits[block] = has(index.twice, runs[block])  # a block always finds itself once
    hits[~block] = has(index.once, runs[~block])
    before = np.concatenate([[0], np.cumsum(hits)])
    n = max(0, len(words) - window + 1)
    return before[window - size + 1 :][:n] > before[:n]


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` for each row of ``docs``.

    ``text`` is what is left, with one space between words.  Earlier means a smaller ``doc_id``,
    or the same document and an earlier word.  All windows are judged on the texts as given.  A
    null text has no words; a row without an id keeps all of its; rows with the same id count as
    one document and don't repeat each other at the same place; an empty table gives no rows.
    """
    with_python_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(MIN_BUCKETS, size // BUCKET_BYTES)
    block = (window + 1) // 2  # the longest block that every window covers whole, wherever it starts
    named = docs.where("doc_id is not null")
    slices = filter_slices(named, lambda texts: _block_hashes(texts, block))
    index = docs.sparkSession.sparkContext.broadcast(Filters(*(filter_bits(slices, name) for name in Filters._fields)))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of windows by hash, and blocks of windows already known to be later ones."""
        held: list[tuple[np.ndarray, ...]] = []
        n_held = 0

        def flush() -> pa.RecordBatch:
            hashes, ids, at = (np.concatenate(c) for c in zip(*held))
            first, later = _later(hashes, ids, at)
            first = np.sort(first)
            out = [(k, None, b) for k, b in _blocks((hashes[first] % np.uint64(parts)).astype(np.int64), ids[first], at[first], hashes[first])]
            out += [(k, k, b) for k, b in _blocks(_part_of(ids[later], parts), ids[later], at[later])]
            return _rows(out)

        for batch in batches:
            ids = np.asarray(batch.column(0))
            for group in text_batches(batch.column(1)):
                words = group.word_hashes()
                keep = np.flatnonzero(whole_windows(group, window) & _around_hits(group, words, index.value, block, window))
                if len(keep):
                    row = group.word_row()[keep]
                    at = keep - group.first_word[row]
                    held.append((windows(words, window)[keep], ids[group.first_row + row], at))
                    n_held += len(keep)
                if n_held > WINDOWS_AT_ONCE:
                    yield flush()
                    held, n_held = [], 0
        if held:
            yield flush()

    def later_places(table: pa.Table) -> pa.Table:
        """The later places of each window of a bucket, by the part that holds their documents."""
        known = table["part"].to_pylist()
        blocks = table["block"].to_pylist()
        out = [(0, part, block) for part, block in zip(known, blocks) if part is not None]
        fresh = [_unpack(block, 3) for part, block in zip(known, blocks) if part is None]
        if fresh:
            ids, at, hashes = np.concatenate(fresh, axis=1)
            _, later = _later(hashes, ids.view(np.int64), at)
            later = later[np.lexsort((at[later], ids[later]))]
            out += [(0, k, b) for k, b in _blocks(_part_of(ids[later].view(np.int64), parts), ids[later], at[later])]
        return pa.Table.from_batches([_rows(out)]).select(["part", "block"])

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        blocks = [_unpack(block, 2) for block in repeats["block"].to_pylist()]
        ids, at = np.concatenate(blocks, axis=1) if blocks else np.zeros((2, 0), np.uint64)
        order = np.argsort(ids.view(np.int64), kind="stable")
        ids, at = ids.view(np.int64)[order], at[order].astype(np.int64)
        kept, n_words, n_removed = [], [], []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
            words = text.encode().split()
            starts = at[slice(*np.searchsorted(ids, [doc_id, doc_id + 1]))] if doc_id is not None else at[:0]
            starts = starts[starts + window <= len(words)]
            if len(starts):
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                left = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
            else:
                left = words
            kept.append(b" ".join(left).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
        return pa.table({"doc_id": texts["doc_id"], "text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    found = named.mapInArrow(places, "bucket long, part long, block binary")
    later = found.groupBy("bucket").applyInArrow(later_places, "part long, block binary")

    @F.arrow_udf("bigint")
    def part(ids: pa.Array) -> pa.Array:
        return pa.array(_part_of(np.asarray(ids.fill_null(0)), parts))

    by_part = docs.withColumn("part", part("doc_id")).groupBy("part")
    return by_part.cogroup(later.groupBy("part")).applyInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def _rows(rows: list[tuple[int, int | None, bytes]]) -> pa.RecordBatch:
    bucket, part, block = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(bucket, pa.int64()), pa.array(part, pa.int64()), pa.array(block, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "part", "block"])
