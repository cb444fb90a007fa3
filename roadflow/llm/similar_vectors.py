"""Links and groups of similar embeddings: an exact range join on the angle between vectors.

Pivots, a few of the vectors themselves, divide the space into cells: each vector belongs to its
nearest pivot.  Angles obey the triangle inequality, so a vector can only be within reach of a cell
if that cell's pivot is at most twice the join's radius further away than its own pivot.  It is
copied to the cells that pass this test and to no others.  Vectors that lie in many directions at once
leave little to rule out, and then the join compares nearly all blocks of vectors with each other.

A cell of any size is dealt into blocks of about ``BLOCK_ROWS`` vectors, and each pair of blocks is one
independent task.  A task counts its links and hands on only enough of them to keep its groups together, so
thousands of copies of one vector never turn into a row for each of their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.near_duplicates import connected
from roadflow.llm.storage import saved, with_python_workers

MIN_COSINE = 0.9
BLOCK_ROWS = 16_384
MAX_PIVOTS = 1_024
STEP_ROWS = 512
# Sums in single precision are off by less than this; closer calls are repeated in double precision.
SINGLE_ERROR = 1e-4
MAX_BLOCKS = 1 << 20
SENT_ROWS = 100_000


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    if not len(vectors):
        return np.zeros((0, 0))
    rows = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps squares of huge and tiny components in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1.0, 1.0))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while (above := parent[roots]).tobytes() != roots.tobytes():
        roots = above
    return roots


def _linked(left: np.ndarray, right: np.ndarray, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many links each row of ``left`` and then of ``right`` has, and a row that stands for its group.

    With ``same``, both are one block, and a row isn't linked with itself.
    """
    n = len(left)
    first = 0 if same else n
    links, parent = np.zeros(first + len(right), dtype=np.int64), np.arange(first + len(right))
    narrow = right.astype(np.float32)
    for start in range(0, n, STEP_ROWS):
        cosines = left[start : start + STEP_ROWS].astype(np.float32) @ narrow.T
        near = cosines >= min_cosine
        close = np.abs(cosines - np.float32(min_cosine)) < SINGLE_ERROR
        if close.any():
            i, j = np.nonzero(close)
            near[i, j] = np.einsum("ij,ij->i", left[start + i], right[j]) >= min_cosine
        if same:
            own = np.arange(len(near))
            near[own, start + own] = False
        links[start : start + len(near)] += near.sum(axis=1)
        if not same:
            links[n:] += near.sum(axis=0)
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            roots = np.unique(_roots(parent, np.append(np.flatnonzero(near[i]) + first, start + i)))
            parent[roots] = roots[0]
    return links, _roots(parent, np.arange(len(parent)))


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vec_id`` and ``embedding`` are read; other columns are ignored.  Two vectors are linked when their
    cosine is at least ``min_cosine``, ``component_id`` is the smallest id that links reach, the vector's own
    included, and ``kept`` marks the rows that bear it.  Vectors that are null, empty or zero, or hold a
    null or non-finite component, are linked with nothing, and so are vectors of different lengths and rows without an
    id.  A repeated row counts once as a partner, and each of its rows gets the same result; an id with
    several vectors has the links of all of them.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    with_python_workers(spark)
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
    usable &= F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    some = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropDuplicates()
    some = saved(some.withColumn("width", F.size("embedding")), "vectors")

    links = []
    for row in some.groupBy("width").count().orderBy("width").collect():  # nearly always one length
        links.append(_joined(some.where(F.col("width") == row["width"]).drop("width"), row["count"], min_cosine))
    if not links:
        found = spark.createDataFrame([], "vec_id long, n_links long, component_id long")
    else:
        pieces = links[0]
        for more in links[1:]:
            pieces = pieces.unionByName(more)
        pieces = saved(pieces, "vector-links")
        groups = connected(pieces.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
        counts = pieces.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
        found = counts.join(groups.select(F.col("id").alias("vec_id"), F.col("group").alias("component_id")), "vec_id", "left")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _joined(vectors: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """``vec_id``, ``root`` and ``links``: for each linked vector and task, its links there and one vector of its group."""
    spark = vectors.sparkSession
    # The ids with the smallest hashes are a random choice that is the same in every run.
    n_pivots = min(MAX_PIVOTS, -(-count // BLOCK_ROWS))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(n_pivots).select("embedding").toArrow()
    pivots = _unit_rows(chosen.column(0).combine_chunks())

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(pivots), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                sizes += np.bincount(_angles(_unit_rows(batch.column(0)), pivots).argmin(axis=1), minlength=len(pivots))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(sizes)], names=["cell", "size"])

    cells = vectors.select("embedding").mapInArrow(homes, "cell long, size long").groupBy("cell").agg(F.sum("size").alias("size"))
    blocks = np.ones(len(pivots), dtype=np.int64)
    for row in cells.collect():  # at most ``MAX_PIVOTS`` rows
        blocks[row["cell"]] = max(1, -(-row["size"] // BLOCK_ROWS))
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    reach = 2 * math.acos(min_cosine) + 1e-9

    def to_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every pair of blocks in which it may have a partner."""
        cell_of_block = np.repeat(np.arange(len(pivots)), blocks)
        step = max(1, SENT_ROWS // len(cell_of_block))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            angles = _angles(_unit_rows(batch.column(1)), pivots)
            home = angles.argmin(axis=1)
            own = angles[np.arange(len(home)), home]
            block = first_block[home] + np.asarray(batch.column(2)) % blocks[home]
            row, other = np.nonzero((angles <= own[:, None] + reach)[:, cell_of_block])
            mine = block[row]
            pair = np.minimum(mine, other) * MAX_BLOCKS + np.maximum(mine, other)
            sent = batch.select([0, 1]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(mine), pa.array(pair)], names=["vec_id", "embedding", "block", "pair"])

    def compare(table: pa.Table) -> pa.Table:
        ids, block = np.asarray(table.column("vec_id")), np.asarray(table.column("block"))
        rows = _unit_rows(table.column("embedding").combine_chunks())
        low = block == block.min()
        pair = int(table.column("pair")[0].as_py())
        if pair // MAX_BLOCKS == pair % MAX_BLOCKS:
            links, roots = _linked(rows, rows, True, min_cosine)
        elif low.all():
            links, roots = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        else:
            ids = np.concatenate([ids[low], ids[~low]])
            links, roots = _linked(rows[low], rows[~low], False, min_cosine)
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "root": ids[roots[some]], "links": links[some]})

    placed = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 40)).alias("deal"))
    element = vectors.schema["embedding"].dataType.simpleString()
    pairs = placed.mapInArrow(to_pairs, f"vec_id long, embedding {element}, block long, pair long")
    return pairs.groupBy("pair").applyInArrow(compare, "vec_id long, root long, links long")
