"""Token counts of documents under edits, without encoding whole documents again.

A document's words lie in segments, the leaves of a tree whose nodes hold the sums of characters
and tokens below them.  An edit finds its segments by their characters, encodes only those anew,
with the words at its edges, and updates the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import with_python_workers
from roadflow.llm.tokens import WordEncoder, encoder

SEGMENT_CHARS = 400
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _segments(text: str) -> list[str]:
    """``text`` cut after the first white space that follows each ``SEGMENT_CHARS`` characters."""
    cuts = [0]
    while space := SPACE.search(text, cuts[-1] + SEGMENT_CHARS):
        cuts.append(space.end())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SegmentTree:
    """A text in segments that end after white space, with sums of their characters and tokens."""

    def __init__(self, text: str, words: WordEncoder):
        self.words = words
        self.texts = _segments(text)
        self.size = 1 << max(0, len(self.texts) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), dtype=np.int64)
        for i, ids in enumerate(words.texts_ids(self.texts)):
            self.sums[self.size + i] = len(self.texts[i]), len(ids) // 4
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place``, and where in it."""
        node = 1
        while node < self.size:
            node *= 2
            if place >= self.sums[node, 0] and self.sums[node + 1, 0]:
                place -= int(self.sums[node, 0])
                node += 1
        return node - self.size, place

    def replace(self, start: int, end: int, text: str) -> int:
        """Puts ``text`` in place of the characters from ``start`` to ``end``; returns how many were encoded.

        Places are cut to the text's length.
        """
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, before = self._find(start)
        last, after = self._find(end)
        joined = self.texts[first][:before] + text + self.texts[last][after:]
        # a word may now run on into the neighbouring segments
        while first > 0 and (not self.texts[first - 1] or not self.texts[first - 1][-1:].isspace()):
            first -= 1
            joined = self.texts[first] + joined
        while last + 1 < len(self.texts) and not joined[-1:].isspace():
            last += 1
            joined += self.texts[last]
        for i in range(first, last + 1):
            self._set(i, joined if i == first else "")
        return len(joined)

    def _set(self, i: int, text: str) -> None:
        self.texts[i] = text
        node = self.size + i
        self.sums[node] = len(text), len(self.words.texts_ids([text])[0]) // 4
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]


def count_after_edits(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` with its tokens before and after the edits in column ``edits``.

    ``edits`` is an array of structs ``start, end, text``, applied in order, each to the result of
    the one before; places count characters and are cut to the text.  ``n_before`` and ``n_after``
    count tokens, ``n_encoded`` the characters encoded for the edits.  Null texts, edit lists and
    replacements count as empty; repeated rows are counted each; an empty table gives no rows.
    """
    with_python_workers(docs.sparkSession)

    @F.arrow_udf("struct<n_before: bigint, n_after: bigint, n_encoded: bigint>")
    def count(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = []
        for text, changes in zip(texts.to_pylist(), edits.to_pylist()):
            tree = SegmentTree(text or "", encoder(tokenizer_file))
            before = tree.tokens
            encoded = sum(tree.replace(c["start"] or 0, c["end"] or 0, c["text"] or "") for c in changes or () if c)
            rows.append({"n_before": before, "n_after": tree.tokens, "n_encoded": encoded})
        return pa.array(rows, pa.struct([(n, pa.int64()) for n in ("n_before", "n_after", "n_encoded")]))

    return docs.select("doc_id", count(F.col("text").cast("string"), F.col("edits")).alias("c")).select("doc_id", "c.*")
