"""The corpus operators against plain versions of their rules, over small rows made up for the tests.

The rows hold nulls, empty and repeated texts, ties, and columns whose names clash with results.
All names, numbers, addresses and credentials in them are invented.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import (
    benchmark_overlap,
    credentials,
    html_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_lines,
    repeated_passages,
)
from roadflow.llm.token_counts import SegmentTree, count_after_edits
from roadflow.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, quality string, part string"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(start: int, n: int) -> str:
    return " ".join(f"w{(i * i + 7 * i) % 9973}" for i in range(start, start + n))


LONG = prose(0, 60)
TEXTS = [
    (1, LONG),
    (2, LONG + " " + prose(500, 5)),
    (3, "Shared line of text \nown line a\n" + prose(1000, 30)),
    (4, "shared LINE of text\nown line b\n" + prose(2000, 30)),
    (5, None),
    (6, ""),
    (7, " \n\t\n "),
    (8, "too short"),
    (9, prose(3000, 25) + " " + prose(3000, 25)),
    (None, LONG),
    (10, "é " * 40),
    (11, "Too SHORT"),
    (11, "Too SHORT"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "q", "p") for i, t in TEXTS], SCHEMA)


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicate_groups(docs):
    got = sorted(near_duplicates.near_duplicate_groups(docs).collect(), key=str)
    groups = {r.doc_id: r.component_id for r in got}
    assert len(got) == len(TEXTS)
    assert groups[2] == 1 and groups[11] == 8 and groups[9] == 9 and groups[5] == 5 and groups[None] is None
    sizes = {r.doc_id: r.n_shingles for r in got}
    assert all(sizes[i] == len(shingles(t)) for i, t in TEXTS)


def test_chain_of_links_is_one_group(spark):
    ids = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8)]
    got = near_duplicates.connected(spark.createDataFrame(ids, "a long, b long")).collect()
    assert {r.id: r.group for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}


def test_repeated_passages(docs):
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got[1].n_removed == 0 and got[2].text == prose(500, 5) and got[2].n_removed == 60
    assert got[9].text == prose(3000, 25) and got[None].n_removed == 0 and got[5].n_words == 0
    assert got[10].text == "é" and got[10].n_removed == 39


def test_passages_are_found_wherever_they_start(spark):
    """Repeats of 20 to 41 words at every distance from the texts' beginnings, and one word too short to count."""
    shared = [f"s{i}" for i in range(41)]
    texts = [(0, " ".join(["a", "b", "c", *shared]))]
    for i in range(1, 23):
        lead = [f"x{i}.{k}" for k in range(i)]
        texts.append((i, " ".join([*lead, *shared[i - 1 : i + 19 if i < 22 else 40], f"y{i}"])))
    texts.append((30, " ".join(["z", *texts[5][1].split()[:19], "z"])))
    texts.append((31, " ".join(2 * [f"own{k}" for k in range(23)])))
    got = {r.doc_id: r.n_removed for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {0: 0, **{i: 20 for i in range(1, 22)}, 22: 0, 30: 0, 31: 23}


def test_shared_lines(docs):
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got[3].text == TEXTS[2][1]
    assert got[4].text == "own line b\n" + prose(2000, 30) and got[4].line_counts.dropped == 1
    assert got[5].text is None and got[5].line_counts.total == 1 and got[7].line_counts.total == 3
    assert got[4].quality == "q" and got[8].text == "too short"


def test_quality_rules(docs):
    got = {r.doc_id: r.quality for r in quality_rules.judge_documents(docs).collect()}
    assert got[1].n_words == 60 and not got[1].base_failed and got[1].kept
    assert got[9].n_repeat_words == 50 and got[9].base_failed
    assert got[5].n_words == 0 and got[5].base_failed and got[8].base_failed
    assert got[10].n_repeat_words == 40


def test_text_without_common_words_is_rejected(spark):
    """A made-up word list of the same letters as the prose around it, which has a common word in every seventh place."""
    common = quality_rules.COMMON_WORDS["en"]
    plain = lambda k, n: "".join(chr(97 + (140 * k + n + 1) * 7919 // 26**i % 26) for i in range(5))
    prose_of = lambda k: " ".join(common[n // 7 % 10] if n % 7 == 0 else plain(k, n) for n in range(140))
    texts = [(k, prose_of(k), "en") for k in range(20)] + [(20, " ".join(plain(20, n) for n in range(140)), "en")]
    got = {r.doc_id: r.quality for r in quality_rules.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()}
    assert not got[20].base_failed and got[20].class_distance < quality_rules.MAX_CLASS_DISTANCE
    assert [i for i, q in got.items() if not q.kept] == [20]


def test_languages_without_reference_are_not_compared(spark):
    """Made-up words in Arabic and Korean letters and in a Latin-script language, beside English prose."""
    common = quality_rules.COMMON_WORDS["en"]
    made = lambda first, size, k: "".join(chr(first + (k + 1) * 7919 // size**i % size) for i in range(4))
    english = " ".join(common[n // 3 % 10] if n % 3 == 0 else made(97, 26, n) for n in range(140))
    other = lambda first, size: " ".join(made(first, size, n) for n in range(140))
    texts = [(1, english, "en"), (2, other(0x627, 8), "ar"), (3, other(0xAC00, 999), None), (4, other(97, 26), "fi"), (5, other(97, 26), "en-GB")]
    docs = spark.createDataFrame(texts + [(6, english, "en"), (7, english, "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.quality for r in quality_rules.judge_documents(docs).collect()}
    assert [i for i, q in sorted(got.items()) if not q.kept] == [5] and not got[5].base_failed


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(1, prose(10, 20)), (2, prose(9000, 20)), (3, "TOO short"), (4, None), (5, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlap.find_benchmark_items(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (8, 3), (11, 3)}
    assert benchmark_overlap.find_benchmark_items(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [16, 64])
def test_packing_has_no_gaps(docs, capacity):
    rows = packing.pack_documents(docs, tokenizer_file(), capacity, keep_ids=True).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == r.length <= capacity
    for some in by_sequence.values():
        end = 0
        for r in sorted(some, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    whole = [i for r in sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.piece) for i in r.ids]
    assert whole == encoder(tokenizer_file()).tokenizer.encode(LONG, add_special_tokens=False).ids + [0]


def test_credentials_need_company(spark):
    alone = "x Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1 y"
    texts = [(1, alone), (2, "client_id = reader01 " + alone), (3, 'é token: "abcdefghijkl" z'), (4, "token=short"), (5, None)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_credentials(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [("identifier", 0, 20), ("opaque", 23, 47)], 3: [("assign", 2, 22)], 4: [], 5: []}


def test_personal_data(spark):
    texts = [(1, "é a.b@mail.example.org, +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.25"), (2, "card 4111 1111 1111 1111 or 4111 1111 1111 1112"), (3, None), (4, "")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [k for k, _, _ in got[1]] == ["email", "phone", "ip"] and got[1][0] == ("email", 2, 22)
    assert got[2] == [("card", 5, 24)] and got[3] == [] == got[4]


def test_model_learns_from_all_spans(spark):
    # One span in 200 fails its rule: too few in any small part of the rows, enough in all of them.
    fails = F.col("id") % 200 == 0
    found = spark.range(0, 20000, 1, 4).select(
        F.col("id").alias("row"), F.lit("card").alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(16).cast("long").alias("end"),
        (~fails).alias("sure"), F.array(F.when(fails, 1.0).otherwise(0.0), (F.col("id") % 7).cast("double")).alias("features"),
    )
    trees, threshold = personal_data._fit(found)
    assert threshold == 0.5 and trees.predict(Vectors.dense(0.0, 3.0)) == 1.0


def test_very_long_numbers_are_compared_by_value():
    assert personal_data.passes_rule("ip", "0" * 6000 + "1.1.1.1") and not personal_data.passes_rule("ip", "9" * 6000 + ".1.1.1")


def test_main_text():
    body = "<p>First long paragraph, with commas, and an end.</p><p>Second &amp; last\n one,  <b>bold</b>, too.<p>Short."
    page = f"<html><head><title>T</title><script>x='</p>'</script></head><body><nav><li><a>Menu</a></nav><div class='cookie-notice'>We use, cookies.</div><article><h1>Title</h1>{body}</article><div id=comments><p>Nice, very nice, thanks.</p></div><footer>F</footer>"
    assert html_text.main_text(page) == "Title\nFirst long paragraph, with commas, and an end.\nSecond & last one, bold, too.\nShort."
    assert html_text.main_text("<nav>only a menu</nav>") == ""


def test_edited_counts_equal_full_counts(spark):
    words_of = encoder(tokenizer_file())
    text = prose(0, 300)
    tree = SegmentTree(text, words_of)
    for start, end, new in [(0, 0, "new "), (700, 900, ""), (5, 6, "x y"), (10**6, 10**7, " end"), (0, 10**7, ""), (0, 0, "a b")]:
        tree.replace(start, end, new)
        text = text[:start] + new + text[end:]
        assert "".join(tree.texts) == text
        assert tree.tokens == len(words_of.tokenizer.encode(text, add_special_tokens=False).ids)
    edits = "doc_id long, text string, edits array<struct<start:long,end:long,text:string>>"
    rows = spark.createDataFrame([(1, None, None), (2, "a b", [(0, 1, None)])], edits)
    assert {r.doc_id: (r.n_before, r.n_after) for r in count_after_edits(rows, tokenizer_file()).collect()} == {1: (0, 0), 2: (2, 1)}


def test_repeated_rows_are_one_document(spark):
    """A row that is there twice stays once; rows without an id stay unless their text repeats too."""
    texts = [(1, LONG), (1, LONG), (2, prose(3000, 40)), (3, LONG), (None, prose(5000, 40)), (None, prose(6000, 40))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in [texts[0], texts[2], *texts[4:]])


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (
        near_duplicates.near_duplicate_groups(none),
        repeated_passages.drop_repeated_passages(none),
        repeated_lines.drop_repeated_lines(none),
        quality_rules.judge_documents(none),
        packing.pack_documents(none, tokenizer_file()),
        credentials.find_credentials(none),
        personal_data.find_personal_data(none),
    ):
        assert made.count() == 0


def test_the_filter_of_lines_is_fetched_in_small_parts(spark, monkeypatch):
    """The session's own process may have little memory, and the filter has the same size for every corpus."""
    frame, fetched = type(spark.range(0)), []
    collect = frame.collect

    def measured(df):
        rows = collect(df)
        fetched.append(sum(len(v) for row in rows for v in row if isinstance(v, bytes | bytearray)))
        return rows

    monkeypatch.setattr(frame, "collect", measured)
    lines = "\n".join(f"line number {i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, lines), (2, "line number 7\nanother line")], "doc_id long, text string")
    kept = {row.doc_id: row.text for row in repeated_lines.drop_repeated_lines(docs).collect()}
    assert kept == {1: lines, 2: "another line"}
    assert 0 < max(fetched) <= 8 << 20
