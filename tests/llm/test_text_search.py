"""Page text, personal data and credentials in awkward texts.  All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from roadflow.llm import credentials, html_text, personal_data, worker_memory

BODY = "<p>First long paragraph, with commas, and an end.</p><p>Second paragraph, also, quite long.</p>"
LINES = "First long paragraph, with commas, and an end.\nSecond paragraph, also, quite long."


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='site has-sidebar'><article>{BODY}</article><div class='sidebar'><p>Aside, of some length, too.</p></div></div>",
        f"<article class='post no-comments'>{BODY}</article>",
        f"<article id='social-policy'>{BODY}</article><div class='share'>Share this, please.</div>",
        f"<article>{BODY}</article><div id='comments'><h2>Replies</h2>{BODY * 5}</div>",
    ],
    ids=["wrapper", "class", "id", "comments"],
)
def test_names_do_not_hide_articles(page):
    got = html_text.main_text(page)
    assert got == LINES


def test_headline_and_lead_stay_without_an_article_element():
    page = f"<body><ul><li>Menu</li></ul><div><h1>Head</h1><p>A lead, in short.</p><div>{BODY * 6}</div></div><footer>End</footer></body>"
    assert html_text.main_text(page) == "\n".join(["Head", "A lead, in short.", *[LINES] * 6])


def test_fixed_kinds_equal_their_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "b", "1", "22", "300", ".", ".", "@", "-", "_", "+", " "]) for _ in range(30))
        got = [(kind, start, end) for kind, start, end, sure, _ in personal_data.candidates(text) if sure and kind in plain]
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if personal_data.passes_rule(k, m[0])]
        assert got == want, text


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + " @ 1", "a@" * 500_000, "+1" * 500_000], ids=["digits", "letters", "ats", "pluses"])
def test_long_runs_take_time_with_their_length(text):
    start = time.perf_counter()
    assert not [c for c in personal_data.candidates(text) if c[3]]
    assert time.perf_counter() - start < 20


def test_a_web_address_does_not_confirm_itself(spark):
    address, opaque = "https://example.org/Some-Long-Page-Title-2023", "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1"
    texts = [(1, f"see {address} now"), (2, f"{address} {opaque}"), (3, f"client_id = {opaque}"), (4, f"https://example.org/{'0f' * 10}"), (5, " ".join([address] * 3))]
    found = credentials.find_credentials(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in found}
    assert got == {1: [], 2: [("endpoint", 0), ("opaque", 46)], 3: [], 4: [("hex", 20)], 5: []}


def test_worker_keeps_one_table_until_other_work():
    made = []
    for key in ("a", "a", "b", "a"):
        worker_memory.keep(key, lambda key=key: made.append(key) or key)
    worker_memory.release()
    assert worker_memory.keep("a", lambda: made.append("a")) is None and made == ["a", "b", "a", "a"]
    worker_memory.release()
