"""How the vocabulary of each source differs from that of the other sources in its language.

Texts are reduced to terms: runs of letters, where every character beyond ASCII counts as a letter.  A language
keeps the terms that at least ``MIN_DOCS`` of its documents hold.  Each source then gives every kept
term a smoothed share, in billionths, and two reports compare these shares: every source with each
other one, and every source with its language as a whole, term by term.

The second report never sorts a vocabulary.  A term's share depends only on how often the source and
the language hold it, so terms fall into cells of equal counts.  The excess is worked out once for
each cell, the cells are ranked with the number of terms in them, and only the terms of the
cells that reach the first ``TOP_TERMS`` ranks are looked up and put in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadflow.llm.storage import saved, with_python_workers

MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
PRIOR = 5

HELD_TERMS = 500_000

# What each byte of a text becomes: letters and all bytes of characters beyond ASCII stay, with A-Z as a-z;
# the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())

# The same two reports in DuckDB's SQL, for the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
filled AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n,
           sum(coalesce(c.n, 0)) OVER (PARTITION BY s.lang, s.source) AS total,
           sum(k.n) OVER (PARTITION BY s.lang, s.source) AS lang_total,
           count(*) OVER (PARTITION BY s.lang, s.source) AS v
    FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 5)) // (total + 5 * v) AS p,
           1 + (1000000000::HUGEINT * (lang_n + 5)) // (lang_total + 5 * v) AS q
    FROM filled
), between_sources AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), reports AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN between_sources m ON m.lang = a.lang AND m.source = a.source AND m.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM reports QUALIFY part = 'pair' OR rank <= 50
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that hold it.

    Each task counts what it reads before anything is shuffled, and hands on its counts whenever it
    holds ``HELD_TERMS`` of them, so its memory doesn't depend on the vocabulary.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, docs) in found.items():
                terms, n = pa.array(times, pa.binary()).cast(pa.string()), len(times)
                columns = [pa.repeat(lang, n), pa.repeat(source, n), terms, *(pa.array(map(c.get, times), pa.int64()) for c in (times, docs))]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
                terms = text.translate(TERM_BYTES).split()
                times, docs = found.setdefault((lang, source), (Counter(), Counter()))
                held -= len(times)
                times.update(terms)
                docs.update(set(terms))
                held += len(times)
                if held > HELD_TERMS:
                    yield from counts()
                    held = 0
        yield from counts()

    with_python_workers(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    counted = docs.select(_group("lang"), _group("source"), text).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _group(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _share(count: Column, total: Column, size: Column) -> Column:
    """The smoothed share of a term in billionths, exact at any count, and 1 more so that it is never 0."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.when(size > 0, 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + PRIOR), wide(total + PRIOR * size)))


def _between_sources(sources: DataFrame, held: DataFrame) -> DataFrame:
    """The summed difference of shares over all kept terms, for each ordered pair of sources of a language.

    Sources lack most terms, and all terms that a source lacks have one share, ``zero``.  The sum
    therefore starts as if both lacked every term, and is corrected for the terms that either or both hold.
    """
    pair = lambda name: sources.select("lang", F.col("source").alias(name), F.col("zero").alias(f"{name}_zero"), "size")
    pairs = pair("source").join(pair("item").drop("size"), "lang").where("source <> item")
    apart = lambda a, b: F.abs(F.col(a) - F.col(b))

    cells = held.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    own = pairs.join(cells, ["lang", "source"])
    gain = F.sum(F.col("terms") * (apart("share", "item_zero") - apart("source_zero", "item_zero")))
    own = own.groupBy("lang", "source", "item").agg(gain.alias("gain"))

    a = held.select("lang", "term", F.col("source").alias("a"), F.col("share").alias("p"), F.col("zero").alias("p0"))
    b = held.select("lang", "term", F.col("source").alias("b"), F.col("share").alias("q"), F.col("zero").alias("q0"))
    change = apart("p", "q") - apart("p", "q0") - apart("p0", "q") + apart("p0", "q0")
    shared = a.join(b, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b").agg(F.sum(change).alias("gain"))

    gains = own.unionByName(own.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "gain"))
    for one, other in (("a", "b"), ("b", "a")):
        gains = gains.unionByName(shared.select("lang", F.col(one).alias("source"), F.col(other).alias("item"), "gain"))
    gains = gains.groupBy("lang", "source", "item").agg(F.sum("gain").alias("gain"))
    start = F.coalesce(F.col("size") * apart("source_zero", "item_zero"), F.lit(0))
    value = (start + F.coalesce("gain", F.lit(0))).cast("long").alias("value")
    found = pairs.join(gains, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value)
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order))


def _typical_terms(held: DataFrame) -> DataFrame:
    """The terms that each source uses more than its language does, the largest excess first."""
    cell = ["lang", "source", "n", "lang_n"]
    excess = F.first("share") - F.first("lang_share")
    cells = held.groupBy(cell).agg(F.count("*").alias("terms"), excess.alias("value")).where("value > 0")
    # Cells of equal excess are one step of the ranking.  A step holds at least one term, so the first
    # TOP_TERMS steps of a source are all that can matter.
    falling = W.partitionBy("lang", "source").orderBy(F.desc("value"))
    steps = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    steps = steps.withColumn("step", F.row_number().over(falling)).where(F.col("step") <= TOP_TERMS)
    before = F.coalesce(F.sum("terms").over(falling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    steps = steps.withColumn("before", before).where(F.col("before") < TOP_TERMS).drop("terms", "step")
    wanted = cells.join(steps, ["lang", "source", "value"]).select(*cell, "value", "before")
    among = F.row_number().over(W.partitionBy("lang", "source", "value").orderBy("term"))
    terms = held.join(wanted, cell).withColumn("among", among).where(F.col("among") <= TOP_TERMS)
    terms = terms.withColumn("rank", (F.col("before") + F.col("among")).cast("int")).where(F.col("rank") <= TOP_TERMS)
    return terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of both reports.

    Part ``pair`` ranks the other sources of the language by their summed difference in shares.  Part
    ``term`` ranks up to ``TOP_TERMS`` terms by how much the source's share exceeds the language's.  Ties
    go to the item that comes first in UTF-8 order.

    A null text, language or source counts as an empty one.  A source without terms takes part
    with a count of 0 for each; in a language without kept terms all differences are 0.  Repeated
    rows count as documents of their own, texts of any length count whole, other columns are
    ignored, and an empty table gives an empty report.
    """
    counts = saved(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCS)
    counts = saved(counts.join(kept.drop("docs"), ["lang", "term"]).drop("docs"), "kept-terms")

    # A term's count in its language is on each of its rows; one row of each term sums them up.
    totals = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("size"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(_group("lang"), _group("source")).distinct().join(totals, "lang", "left").join(own, ["lang", "source"], "left")
    sources = sources.fillna(0, ["lang_total", "size", "total"])
    sources = saved(sources.withColumn("zero", _share(F.lit(0), F.col("total"), F.col("size"))), "sources")

    shares = [_share(F.col("n"), F.col("total"), F.col("size")).alias("share"), _share(F.col("lang_n"), F.col("lang_total"), F.col("size")).alias("lang_share")]
    held = saved(counts.join(sources, ["lang", "source"]).select(*counts.columns, "zero", *shares), "term-shares")
    return _between_sources(sources, held).unionByName(_typical_terms(held))
