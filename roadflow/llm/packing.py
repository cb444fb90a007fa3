"""Packing of tokenised documents into training sequences of fixed length.

How many documents have each length is all that decides a good packing, and that histogram has
at most ``capacity`` entries however large the corpus is.  So the plan is made from it alone:
patterns of two or three lengths that fill a sequence exactly are given repeat counts by
non-negative least squares against the histogram, the counts are rounded down to what is there,
and the documents left over get patterns of their own, longest length first.  Each document then
finds its place from its length and its rank among the documents of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadflow.llm.storage import saved, with_python_workers
from roadflow.llm.tokens import encoder

CAPACITY = 2048
SEPARATOR_ID = 0
MIDDLE_LENGTHS = 24
FIT_STEPS = 300

Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's ids and a closing separator, cut into pieces only where longer than ``capacity``.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit numbers;
    ``keep_ids`` adds the ids themselves.  ``task`` and ``rank_in_task`` number the pieces of one
    length within the task that made them.
    """
    with_python_workers(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank_in_task long"
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    if keep_ids:
        schema, names, types = f"{schema}, ids array<int>", [*names, "ids"], [*types, pa.list_(pa.int32())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        end = SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.texts_ids(batch.column(1).fill_null("").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    row = [doc_id, piece, at // 4, length, zlib.crc32(part), task, int(seen[length])]
                    seen[length] += 1
                    for column, value in zip(out, [*row, np.frombuffer(part, dtype="<i4")] if keep_ids else row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(out, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def plan_patterns(histogram: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns of lengths with their repeat counts that use up ``histogram[length]`` exactly."""
    left = histogram.astype(np.int64).copy()
    plan: list[Pattern] = []
    exact = _exact_patterns(left, capacity)
    if len(exact):
        for i in np.argsort(-(wanted := _fit(exact, left, capacity)), kind="stable"):
            lengths = tuple(int(n) for n in exact[i] if n)
            repeats = min(int(wanted[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if repeats > 0:
                plan.append((lengths, repeats))
                for n in lengths:
                    left[n] -= repeats
    return plan + _pack_rest(left, capacity)


def _exact_patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Pairs and triples of present lengths that add up to ``capacity``; pairs have a 0 in front.

    Triples take their shortest part from the commonest lengths only, so their number stays
    at ``MIDDLE_LENGTHS`` for each length whatever the corpus.
    """
    present = np.flatnonzero(histogram[: capacity + 1])
    shortest = present[np.argsort(-histogram[present], kind="stable")][:MIDDLE_LENGTHS]
    found = []
    for first in [0, *sorted(int(n) for n in shortest if n < capacity)]:
        second = present[(present >= first) & (2 * present <= capacity - first)]
        third = capacity - first - second
        ok = histogram[third] > 0
        found.append(np.stack([np.full(ok.sum(), first), second[ok], third[ok]], axis=1))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def _fit(patterns: np.ndarray, histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Repeat counts that come near to the histogram: least squares over counts of 0 or more.

    Accelerated projected gradient steps; the patterns-by-lengths matrix has three entries a row
    and is never built.
    """
    goal = histogram[: capacity + 1].astype(float)
    goal[0] = 0
    real = (patterns > 0).astype(float)

    def used(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), weights=(real * counts[:, None]).ravel(), minlength=capacity + 1)

    uses = used(np.ones(len(patterns)))
    step = 1.0 / (3.0 * max(1.0, uses.max()))
    counts, ahead, pace = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(FIT_STEPS):
        slope = ((used(ahead) - goal)[patterns] * real).sum(axis=1)
        new = np.maximum(0.0, ahead - step * slope)
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / next_pace * (new - counts)
        counts, pace = new, next_pace
    return np.floor(counts + 1e-9)


def _pack_rest(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns for what remains: the longest length, filled up with the longest that still fits.

    Each pattern repeats until one of its lengths runs out, so there are at most ``capacity``.
    """
    plan: list[Pattern] = []
    lengths = [int(n) for n in np.flatnonzero(left)]
    while lengths:
        pattern: list[int] = []
        room, top = capacity, len(lengths) - 1
        while top >= 0 and room > 0:
            n = lengths[top]
            take = min(room // n, int(left[n]))
            pattern += [n] * take
            room -= n * take
            top -= 1
        repeats = min(int(left[n]) // pattern.count(n) for n in set(pattern))
        plan.append((tuple(pattern), repeats))
        for n in pattern:
            left[n] -= repeats
        lengths = [n for n in lengths if left[n]]
    return plan


def _places(plan: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """The plan by length: from which rank on a length's pieces go to which sequence and offset.

    ``key`` is ``length`` and ``rank`` as one sortable number.
    """
    given = np.zeros(capacity + 1, dtype=np.int64)
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, given[n], sequence, offset))
            given[n] += repeats
            offset += n
        sequence += repeats
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return {"length": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document with its sequence and its offset in it.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids``).
    A null text counts as empty and packs as one separator; repeated rows are packed each; other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, capacity, keep_ids), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = saved(by_task, "piece-lengths")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator():  # at most ``capacity`` rows
        histogram[row["length"]] = row["n"]
    places = _places(plan_patterns(histogram, capacity), capacity)
    before = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    earlier = counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("rank_in_task"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(places["length"], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            at = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                mine = length == n
                ranks = places["rank"][first[n] : first[n + 1]]
                at[mine] = first[n] + np.searchsorted(ranks, rank[mine], side="right") - 1
            sequence = places["sequence"][at] + rank - places["rank"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(places["offset"][at])],
                names=[*columns, "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema += (", ids array<int>" if keep_ids else "") + ", sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInArrow(place, schema)
