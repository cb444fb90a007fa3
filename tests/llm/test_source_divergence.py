"""The source audit against its SQL, over small texts made up for the test."""

from __future__ import annotations

import duckdb
import pytest

from roadflow.llm import source_divergence

WORDS = ["Road", "straße", "Ünder", "bridge", "zebra", "no1way", "x"]


def rows_for_test() -> list[tuple]:
    rows = [(i, " ".join(WORDS[k % 7] for k in range(i % 11 + 1)) + f" own{i}", "en", f"s{i % 3}", "a", 1) for i in range(150)]
    rows += [(i, "der Weg, die Brücke " * (i % 4), "de", ["s0", "s1"][i % 2], "b", 2) for i in range(200, 270)]
    return rows + [
        (300, None, "en", "silent", "c", 3),
        (301, "road " * 50_000, "en", None, "c", 3),
        (302, "lonely words", None, None, "c", 3),
        (303, "", "fr", "s0", "c", 3),
        (304, "deux mots", "fr", "s9", "c", 3),
        (304, "deux mots", "fr", "s9", "c", 3),
    ]


@pytest.mark.parametrize("held", [10, source_divergence.HELD_TERMS])
def test_both_reports_equal_their_sql(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    docs = spark.createDataFrame(rows_for_test(), "doc_id long, text string, lang string, source string, term string, n long")
    got = source_divergence.audit_sources(docs)
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    want = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert ("fr", "s0", "pair", "s9", 0, 1) in want and any(row[2] == "term" for row in want)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
