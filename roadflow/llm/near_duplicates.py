"""Groups of near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75
or more.  Such sets must share one of their rarest shingles, so each document is looked up by a
short prefix of its set in rare-first order, and only documents that meet there are compared.

Large groups of copies are kept from turning into all their pairs.  Documents with equal sets
count as one.  In the first passes every set is compared with one partner only, the one that it
meets most often, which joins nearly all members of a group.  The last pass compares all that
still meet across different groups, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadflow.llm.storage import saved, with_python_workers
from roadflow.llm.textbytes import TextBatch, mix, text_batches, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CELL_BITS = 21
CELLS = 1 << CELL_BITS
CELL_SLICES = 128
SET_PARTS = 256
FILTER_BITS = 1 << 26
FRUITFUL = 0.1


def shingle_sets(batch: TextBatch, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and the text of each, sorted by text and hash.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    words = batch.word_hashes(fold_case=True)
    counts = np.diff(batch.first_word)
    runs = windows(words, size)
    row = batch.word_row()
    whole = np.arange(len(words)) + size <= np.repeat(batch.first_word[1:], counts)
    at = np.flatnonzero(whole)
    hashes, rows = [runs[at]], [row[at]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        hashes.append(windows(words, length)[batch.first_word[short]] + np.uint64(length) if len(short) else words[:0])
        rows.append(short)
    hash_all, row_all = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((hash_all, row_all))
    hash_all, row_all = hash_all[order], row_all[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hash_all[1:] != hash_all[:-1]) | (row_all[1:] != row_all[:-1])
    return hash_all[new], row_all[new]


def _set_ids(hashes: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set that only equal sets share; 0 for empty sets."""
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = sizes > 0
    if full.any():
        out[full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts[full]) + sizes[full].astype(np.uint64))
    return out


def _sets(texts: pa.Array) -> Iterator[tuple[TextBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts: the group, all shingles, each text's first one and count, and the set ids."""
    for batch in text_batches(texts):
        hashes, rows = shingle_sets(batch)
        starts = np.searchsorted(rows, np.arange(len(batch) + 1))
        sizes = np.diff(starts)
        yield batch, hashes, starts, sizes, _set_ids(hashes, sizes, starts[:-1])


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _measure(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Each document's set id and size, and how often shingles occur, counted in ``CELLS`` cells.

    A cell counts all shingles whose hash falls into it.  That is enough to tell frequent
    shingles from rare ones, and its size doesn't depend on the corpus; in a larger one, fewer stand out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.uint32)
        names = ["doc_id", "set_id", "n", "part", "cells"]
        for batch in batches:
            ids, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, hashes, _, size, set_id in _sets(batch.column(1)):
                np.add.at(cells, _cell(hashes), np.uint32(1))
                ids.append(set_id)
                sizes.append(size)
            n = batch.num_rows
            columns = [batch.column(0), pa.array(np.concatenate(ids).view(np.int64)), pa.array(np.concatenate(sizes))]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        parts = [part.tobytes() for part in np.split(cells, CELL_SLICES)]
        none = pa.nulls(CELL_SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(CELL_SLICES), pa.int32()), pa.array(parts)], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, dtype=np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "cells"])

    schema = "doc_id long, set_id long, n long, part int, cells binary"
    measured = saved(docs.mapInArrow(measure, schema), "shingle-sets")
    cells = np.zeros((CELL_SLICES, CELLS // CELL_SLICES), dtype=np.int64)
    by_part = measured.where("part is not null").select("part", "cells").repartition("part")
    for row in by_part.mapInArrow(add, "part int, cells binary").collect():  # ``CELL_SLICES`` rows of 128 KB
        cells[row["part"]] = np.frombuffer(row["cells"], dtype=np.int64)
    return measured.where("part is null").select("doc_id", "set_id", "n"), cells.ravel()


def _prefixes(docs: DataFrame, cells: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, as many as a similar set can't all lack.

    ``place`` is the set's size and the shingle's position in its rare-first order.
    """
    ranks = np.empty(CELLS, dtype=np.uint32)
    ranks[np.argsort(cells, kind="stable")] = np.arange(CELLS, dtype=np.uint32)
    order = docs.sparkSession.sparkContext.broadcast(ranks)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for group, hashes, starts, sizes, set_ids in _sets(batch.column(0)):
                first = np.array([i not in seen and not seen.add(i) for i in set_ids.tolist()]) & (sizes > 0)
                row = np.repeat(np.arange(len(group)), sizes)
                rank = order.value[_cell(hashes)]
                by_rank = np.lexsort((hashes, rank, row))
                position = np.arange(len(hashes)) - starts[:-1][row]
                length = sizes - -(-SIMILAR_PERCENT * sizes // 100) + 1
                keep = (position < length[row]) & first[row]
                columns = [hashes[by_rank][keep].view(np.int64), set_ids[row[keep]].view(np.int64), (sizes[row[keep]] << 32) + position[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "set_id", "place"])

    return docs.select("text").mapInArrow(prefixes, "shingle long, set_id long, place long")


def _meetings(prefixes: DataFrame) -> DataFrame:
    """The prefix entries whose shingle another set has too.

    ``own`` is how many entries of a set no other set has: an original has fewer than its
    edited copies.
    """
    together = W.partitionBy("shingle")
    met = prefixes.withColumns({"least": F.min("set_id").over(together), "most": F.max("set_id").over(together)})
    size, position = F.shiftright("place", 32), F.col("place").bitwiseAND(0xFFFFFFFF)
    met = met.where("least < most").select("shingle", "set_id", size.alias("n"), position.alias("position"))
    prefix = F.col("n") - F.ceil(F.col("n") * SIMILAR_PERCENT / 100) + 1
    return met.withColumn("own", prefix - F.count("*").over(W.partitionBy("set_id")))


def _texts_of(docs: DataFrame, set_ids: DataFrame) -> DataFrame:
    """One compressed text for each of ``set_ids``, as ``id`` and ``packed``, and how many shingles each part of its set has.

    A shingle's hash decides its part, so equal shingles of two sets are in the same part.

    A fixed-size filter of the ids picks the texts that travel; if it is too small for a corpus,
    more texts do, and no harm is done.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = np.asarray(batch.column(0)).view(np.uint64)
            for part in np.unique(ids >> np.uint64(58)).tolist():
                mine = ids[ids >> np.uint64(58) == part]
                found.setdefault(part, np.zeros(FILTER_BITS // 64, dtype=bool))[_filter_place(mine)] = True
        packed = [np.packbits(x).tobytes() for x in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(packed, pa.binary())], names=["part", "bits"])

    wanted = np.zeros((64, FILTER_BITS // 512), dtype=np.uint8)
    by_part = set_ids.distinct().repartition(F.shiftrightunsigned("set_id", 58)).mapInArrow(bits, "part int, bits binary")
    for row in by_part.collect():  # 64 rows of 128 KB
        wanted[row["part"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = {0}
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids, packed, parts = [], [], []
            for group, hashes, starts, _, set_ids in _sets(batch.column(0)):
                place = _filter_place(set_ids)
                hit = shared.value[set_ids >> np.uint64(58), place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1
                for i in np.flatnonzero(hit).tolist():
                    set_id = int(set_ids[i].view(np.int64))
                    if set_id not in seen:
                        seen.add(set_id)
                        ids.append(set_id)
                        packed.append(pack.compress(group.data[group.bounds[i] : group.bounds[i + 1]].tobytes()))
                        part = (hashes[starts[i] : starts[i + 1]] % np.uint64(SET_PARTS)).astype(np.int64)
                        parts.append(np.bincount(part, minlength=SET_PARTS).astype(np.uint32).tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "packed", "parts"])

    return saved(docs.select("text").mapInArrow(texts, "id long, packed binary, parts binary"), "met-texts").dropDuplicates(["id"])


def _may_overlap(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose sets can still share enough, whatever shingles they hold.

    This is the suffix filter: two sets share at most the smaller count of each part.
    """

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint32).reshape(-1, SET_PARTS).astype(np.int64) for c in batch.columns[2:])
            most = np.minimum(one, other).sum(axis=1)
            keep = (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (one.sum(axis=1) + other.sum(axis=1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    parts = lambda name: texts.select(F.col("id").alias(name), F.col("parts").alias(f"parts_{name}"))
    both = pairs.join(parts("a"), "a").join(parts("b"), "b").select("a", "b", "parts_a", "parts_b")
    return both.mapInArrow(enough, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose sets are similar, each compared once."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        last: tuple[bytes, np.ndarray] = (b"", np.zeros(0, np.uint64))

        def as_set(packed: bytes) -> np.ndarray:
            return next(_sets(pa.array([unpack.decompress(packed).decode()])))[1]

        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if other != last[0]:
                    last = (other, as_set(other))
                mine = as_set(one)
                common = len(np.intersect1d(mine, last[1], assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(mine) + len(last[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(texts.select(F.col("id").alias("a"), F.col("packed").alias("text_a")), "a")
    both = one.join(texts.select(F.col("id").alias("b"), F.col("packed").alias("text_b")), "b")
    return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"), "links")


def _filter_place(ids: np.ndarray) -> np.ndarray:
    return ids % np.uint64(FILTER_BITS // 64)


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every linked id: the smallest id that its links reach.

    Every id takes the smallest group among its neighbours, then the group of that group, until
    nothing changes; the second step halves long chains, so the rounds grow with the logarithm
    of their length.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    edges = saved(both.distinct(), "edges")
    groups = saved(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("group")), "groups")
    while True:
        of_other = groups.select(F.col("id").alias("other"), F.col("group").alias("near"))
        near = edges.join(of_other, "other").groupBy("id").agg(F.min("near").alias("near"))
        hooked = groups.join(near, "id").select("id", "group", F.least("group", "near").alias("new"))
        above = groups.select(F.col("id").alias("new"), F.col("group").alias("top"))
        moved = saved(hooked.join(above, "new").select("id", "group", F.least("new", "top").alias("new")), "groups")
        changed = not moved.where("new <> group").isEmpty()
        groups = moved.select("id", F.col("new").alias("group"))
        if not changed:
            return groups


def _across_groups(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of shingles that sets of different groups have, each with its set's group."""
    grouped = met.join(groups.select(F.col("id").alias("set_id"), "group"), "set_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return saved(grouped.join(mixed.select("shingle"), "shingle"), "open-shingles")


def _similar_size(n: Column, m: Column) -> Column:
    return (100 * n >= SIMILAR_PERCENT * m) & (100 * m >= SIMILAR_PERCENT * n)


def _best_partners(entries: DataFrame, turn: int) -> DataFrame:
    """For each set one pair: with the set that leads most of its shingles, from another group.

    A shingle is led, among sets of about one size, by the set with the fewest shingles of its own,
    which edited copies all resemble; every other turn by one of a group chosen by hash.  Copies
    share most shingles, so they nearly all choose the same partner.
    """
    rank = F.xxhash64("group", F.lit(turn)) if turn % 2 else F.col("own")
    entries = entries.withColumn("band", F.floor(F.log("n") / F.log(F.lit(100 / SIMILAR_PERCENT))))
    leaders = entries.groupBy("shingle", "band").agg(F.min(F.struct(rank.alias("rank"), "group", "set_id", "n")).alias("lead"))
    votes = entries.join(leaders, ["shingle", "band"]).where((F.col("group") != F.col("lead.group")) & _similar_size(F.col("n"), F.col("lead.n")))
    votes = votes.groupBy("set_id", F.col("lead.set_id").alias("partner")).agg(F.count("*").alias("votes"))
    best = votes.groupBy("set_id").agg(F.max(F.struct("votes", "partner")).alias("best"))
    return best.select(F.greatest("set_id", "best.partner").alias("a"), F.least("set_id", "best.partner").alias("b")).distinct()


def _all_partners(entries: DataFrame) -> DataFrame:
    """All pairs of sets from different groups that may still be similar.

    The rarest shingle that two similar sets share stands so early in both that what follows it can still reach the
    overlap they need.  Shingles further back can't be that one, so they bring no sets together, and the smaller
    set of a pair is only looked up by the first part of its prefix.
    """
    needs = lambda n, m: SIMILAR_PERCENT * (n + m)
    early = entries.where((100 + SIMILAR_PERCENT) * (F.col("n") - F.col("position")) >= needs(F.col("n"), F.col("n")))
    a, b = early.alias("a"), entries.alias("b")
    rest = F.least(F.col("a.n") - F.col("a.position"), F.col("b.n") - F.col("b.position"))
    enough = (100 + SIMILAR_PERCENT) * rest >= needs(F.col("a.n"), F.col("b.n"))
    ordered = F.struct("a.n", "a.set_id") < F.struct("b.n", "b.set_id")
    across = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group")) & ordered
    met = a.join(b, across & _similar_size(F.col("a.n"), F.col("b.n")) & enough)
    return met.select(F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A-Z count as a-z.  ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  A document of under five words has its word sequence as its one
    shingle; one without words, or with a null text, has none and is linked with nothing, and
    so is a row without an id.  Repeated rows belong together; an empty table gives no rows.
    """
    with_python_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    measured, cells = _measure(docs)
    met = saved(_meetings(_prefixes(docs, cells)), "shared-shingles")
    texts = _texts_of(docs, met.select("set_id"))

    links = docs.sparkSession.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    tried, groups = links, links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    for turn in count():
        entries = _across_groups(met, groups)
        pairs = saved(_best_partners(entries, turn).join(tried, ["a", "b"], "left_anti"), "partners")
        found = _verified(pairs, texts)
        links, tried = links.union(found), tried.union(pairs)
        n_found, n_pairs = found.count(), pairs.count()
        groups = connected(links)
        if n_found < FRUITFUL * n_pairs or not n_found:
            break
    rest = _all_partners(_across_groups(met, groups)).join(tried, ["a", "b"], "left_anti")
    groups = connected(links.union(_verified(_may_overlap(rest, texts), texts)))

    sets = measured.join(groups.select(F.col("id").alias("set_id"), "group"), "set_id", "left")
    alone = (F.col("n") == 0) | F.col("doc_id").isNull()
    sets = saved(sets.select("doc_id", "n", F.when(~alone, F.coalesce("group", "set_id")).alias("group")), "grouped-sets")
    smallest = sets.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return sets.join(smallest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
