"""Removal of lines that several documents share: menus, notices, licence lines.

Most lines occur once, so most of the work is to find that out cheaply.  One pass puts the hash
of every line into a pair of Bloom filters, one for hashes seen once and one for hashes seen
again.  A second pass sends only lines that the second filter knows to the exact comparison.
The filters have a fixed size: a corpus too large for them lets more lines through to the exact
step, which then costs a digest and an id for each line, and gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.hash_filters import filter_bits, filter_slices, has
from roadflow.llm.storage import saved, with_python_workers
from roadflow.llm.textbytes import WHITE_SPACE, lines_of, text_batches

MIN_CHARS = 10


def _line_hashes(texts: pa.Array, min_chars: int) -> Iterator[np.ndarray]:
    """For each group of texts, the hashes of its long enough lines, once for each text."""
    for batch in text_batches(texts):
        lines = lines_of(batch)
        long = lines.chars >= min_chars
        hashes = batch.slice_hashes(lines.key_starts[long], lines.key_ends[long], fold_case=True)
        rows = lines.row[long]
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        yield hashes[new]


def _digest(line: bytes) -> bytes:
    return hashlib.md5(line.strip(WHITE_SPACE).lower(), usedforsecurity=False).digest()


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each shared line left only in the document with the smallest ``doc_id``.

    Lines are compared without white space at their ends and with A-Z in lower case; lines
    shorter than ``min_chars`` characters then always stay.  All other columns stay as they are,
    and two are added: ``line_counts.total`` and ``line_counts.dropped``.  A null text stays null
    and counts as one empty line.  Rows without an id keep all their lines.  Rows with the same
    id count as one document.  An empty table stays empty.
    """
    spark = docs.sparkSession
    with_python_workers(spark)
    filters = filter_slices(docs.where("doc_id is not null"), lambda texts: _line_hashes(texts, min_chars))
    repeated = spark.sparkContext.broadcast(filter_bits(filters, "twice"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            doc_ids = np.asarray(batch.column(0))
            for group in text_batches(batch.column(1)):
                lines = lines_of(group)
                long = np.flatnonzero(lines.chars >= min_chars)
                hashes = group.slice_hashes(lines.key_starts[long], lines.key_ends[long], fold_case=True)
                hits = long[has(repeated.value, hashes)]
                text = group.data.tobytes() if len(hits) else b""
                found = {
                    (int(row), _digest(text[start:end]))
                    for row, start, end in zip(lines.row[hits], lines.key_starts[hits], lines.key_ends[hits])
                }
                ids += [doc_ids[group.first_row + row] for row, _ in found]
                digests += [digest for _, digest in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "line"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = saved(ids.mapInArrow(suspects, "doc_id long, line binary"), "suspected-lines")
    repeated.destroy()  # what it was for is written
    shared = found.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    drops = (
        found.join(shared, "line")
        .where("doc_id > first")
        .groupBy(F.col("doc_id").alias("drop_id"))
        .agg(F.collect_set("line").alias("drop_lines"))
    )

    @F.arrow_udf("struct<text: string, dropped: bigint>")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, dropped = [], []
        for text, drop in zip(texts.to_pylist(), lines.to_pylist()):
            gone = set(drop or ())
            before = (text or "").encode().split(b"\n") if gone else []
            after = [line for line in before if _digest(line) not in gone]
            kept.append(b"\n".join(after).decode())
            dropped.append(len(before) - len(after))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])

    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = source.join(drops, F.col("doc.doc_id").cast("long") == F.col("drop_id"), "left")
    shared_lines = F.col("drop_lines").isNotNull()
    # A filter on the new text would otherwise run the function a second time, in Python workers of its own.
    once = without.asNondeterministic()
    joined = joined.withColumn("kept", once(F.when(shared_lines, F.col("doc.text")), F.col("drop_lines")))
    text = F.when(shared_lines & F.col("doc.text").isNotNull(), F.col("kept.text")).otherwise(F.col("doc.text"))
    whole = F.coalesce("doc.text", F.lit(""))
    total = F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    counts = F.struct(total.cast("long").alias("total"), F.col("kept.dropped").alias("dropped")).alias("line_counts")
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "line_counts"]
    return joined.select(*columns, counts)
