"""The corpus pipeline as a whole, and near-duplicates among crowded groups.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from roadflow.llm import near_duplicates
from tests.llm.test_corpus import shingles, tokenizer_file

COMMON = ["the", "of", "and", "to", "in", "a", "is", "that"]


def english(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    plain = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(3, 8)))
    return " ".join(rng.choice(COMMON) if rng.random() < 0.4 else plain() for _ in range(n)) + "."


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_file().rsplit("/", 1)[0])
    item = english(900, 60)
    texts = {i: english(i) for i in range(1, 9)}
    texts |= {3: "One line that two documents share.\n" + texts[3], 4: "One line that two documents share.\n" + texts[4]}
    texts |= {10: texts[1], 11: texts[2] + " with a few more words", 12: texts[5] + " " + item, 13: "too short", 14: None, 15: "ab " * 200}
    texts |= {16: english(16, 30_000)}
    rows = [(i, t, "en", None, f"q{i}", "lc", i) for i, t in texts.items()] + [(1, texts[1], "en", None, "q1", "lc", 1)]
    names = ["doc_id", "text", "lang", "n_chars", "quality", "line_counts", "a.b"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, c string, d string, e long").toDF(*names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clean = [1, 2, 3, 4, 5, 6, 7, 8]
    # Document 10 repeats the only line of document 1, so nothing of it is left after the second stage.
    left = [[1, *clean, 10, 11, 12, 16], [1, *clean, 11, 12, 16], [*clean, 12, 16], [*clean, 16]]
    for (_, stage), want in zip(corpus_pipeline.STAGES, left):
        docs = stage(spark, docs, root).checkpoint()
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", "quality", "line_counts", "a.b"]
        assert sorted(r.doc_id for r in rows) == want
        assert all((r.quality, r.line_counts, r["a.b"]) == (f"q{r.doc_id}", "lc", r.doc_id) for r in rows)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[3].startswith("One line") and texts[4] == english(4)
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(left[-1])


def test_shared_lines_are_removed_in_one_python_step(spark, root):
    """A second step would double the Python workers, each of which later holds a token encoder."""
    lines = corpus_pipeline.without_shared_lines(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    assert lines._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_documents(spark, root, tmp_path):
    folder = tmp_path / "empty"
    spark.read.parquet(f"{root}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(folder)).count() == 0


def test_groups_equal_all_pairs_with_a_large_group_and_a_common_phrase(spark):
    """A third of all texts are edits of one text, and every text has one phrase."""
    rng = random.Random(5)
    phrase, original = "one phrase that every single text has somewhere", english(50, 60).split()
    texts = {}
    for i in range(150):
        words = list(original) if i % 3 == 0 else english(1000 + i // 4, 40).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        texts[i] = " ".join(words[:20] + phrase.split() + words[20:])
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = [(i, j) for i in texts for j in texts if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == group and len(links) > 100 and len(set(group.values())) > 20
