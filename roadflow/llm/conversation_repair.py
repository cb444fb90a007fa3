"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, so for each number
of turns there is one sequence of roles.  The turns are aligned with these sequences as words are aligned
in a spelling check: a turn is kept, gets another role or is deleted, and missing turns are put in,
each at a price.  The cheapest edits win; among equally cheap ones, those whose letters come first.

All sequences end in the same way, so one table of edit costs, filled from the last turn back, serves every length.
The cost of a simple repair limits how far the number of turns may drift from the sequence, and only that band
of the table is filled.

Turns stream through the tasks in order.  A task holds one small code for each turn of a conversation, never its
texts, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from roadflow.llm.storage import saved, with_python_workers

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
NEVER = 1 << 29
LEGAL_STEPS = {"su", "ua", "au"}
# The edits by letter, in the order in which equally cheap ones are preferred.
EDITS = "DIKR"
SHORT = 32

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _fits(code: int, role: str) -> int:
    """What it costs to use a turn in the place of ``role``; ``code`` has its initial's index and its fault."""
    initial, fault = "usa-"[code >> 2], code & 3
    if fault in (1, 2) or (role == "s" != initial):
        return NEVER
    return (0 if initial == role else REROLE) + (CUT_OFF if fault == 3 else 0)


_COSTS = {role: np.array([_fits(code, role) for code in range(16)], dtype=np.int32) for role in "usa"}


class _Alignment:
    """Costs of aligning the last turns of a conversation with the last places of a sequence of roles.

    ``row(i)[m]`` is the least cost of the turns from ``i`` on for ``m`` places, the last of which is the
    assistant's.  Rows are stored at intervals of ``step``, and those between them are filled again when they are read.
    """

    def __init__(self, codes: bytes) -> None:
        self.codes = np.frombuffer(codes, dtype=np.uint8)
        n = len(self.codes)
        # Deleting what must go and the last odd turn, and giving the others the roles in turn, is always possible.
        used = self.codes[(self.codes & 3) % 3 == 0]
        used = used[: len(used) // 2 * 2]
        in_turn = int(_COSTS["u"][used[::2]].sum() + _COSTS["a"][used[1::2]].sum())
        self.incumbent = min(DELETE * n, DELETE * (n - len(used)) + in_turn)
        self.spare, self.drift = self.incumbent // DELETE, self.incumbent // INSERT
        self.width = n + self.drift + 1
        self.step = max(SHORT, math.isqrt(n))
        self.stored = {n: np.arange(self.width, dtype=np.int32) * INSERT}
        self.block: dict[int, np.ndarray] = {}
        row = self.stored[n]
        for i in range(n - 1, -1, -1):
            row = self._before(i, row)
            if i % self.step == 0:
                self.stored[i] = row

    def _band(self, i: int) -> tuple[int, int]:
        left = len(self.codes) - i
        return max(0, left - self.spare), min(self.width, left + self.drift + 1)

    def _before(self, i: int, below: np.ndarray) -> np.ndarray:
        low, high = self._band(i)
        row = np.full(self.width, NEVER, dtype=np.int32)
        row[low:high] = below[low:high] + DELETE
        code = self.codes[i]
        for first, role in ((1, "a"), (2, "u")):
            at = np.arange(max(low, 1) + (max(low, 1) - first) % 2, high, 2)
            row[at] = np.minimum(row[at], below[at - 1] + _COSTS[role][code])
        steps = self.stored[len(self.codes)][low:high]
        row[low:high] = np.minimum.accumulate(row[low:high] - steps) + steps
        return row

    def row(self, i: int) -> np.ndarray:
        if i not in self.stored and i not in self.block:
            end = min(len(self.codes), (i // self.step + 1) * self.step)
            row, self.block = self.stored[end], {}
            for k in range(end - 1, i // self.step * self.step, -1):
                row = self.block[k] = self._before(k, row)
        return self.stored[i] if i in self.stored else self.block[i]


@lru_cache(maxsize=100_000)
def _cheapest_short(codes: bytes) -> tuple[int, str]:
    return _cheapest(codes)


def _cheapest(codes: bytes) -> tuple[int, str]:
    """The least cost of a repair and the letters of its edits.

    The lengths that reach the least cost are traced together, letter by letter: all whose next
    edit can't be the smallest letter drop out.
    """
    table, n = _Alignment(codes), len(codes)
    even = np.arange(0, table.width, 2)
    # A conversation with a system turn deletes all before that turn, keeps it, and has at least one pair after it.
    openings = [(k, DELETE * k + int(_COSTS["s"][codes[k]])) for k in range(min(n, table.spare + 1)) if _COSTS["s"][codes[k]] < NEVER]
    costs = {k: cost + table.row(k + 1)[2::2] for k, cost in openings}
    least = min([int(table.row(0)[even].min()), *(int(c.min()) for c in costs.values() if len(c))])
    starts = [("", 0, even[table.row(0)[even] == least])]
    starts += [("D" * k + "K", k + 1, 2 + 2 * np.flatnonzero(c == least)) for k, c in costs.items()]
    return least, min(prefix + _trace(table, i, places) for prefix, i, places in starts if len(places))


def _trace(table: _Alignment, i: int, places: np.ndarray) -> str:
    """The smallest letters that lead from turn ``i`` and one of ``places`` to the end at least cost."""
    letters = []
    while i < len(table.codes) or places.min() > 0:
        here = table.row(i)[places]
        inner = np.maximum(places - 1, 0)
        options = {"I": (places > 0) & (here == table.row(i)[inner] + INSERT)}
        if i < len(table.codes):
            below, code = table.row(i + 1), table.codes[i]
            use = np.where(places % 2 == 1, _COSTS["a"][code], _COSTS["u"][code])
            fits = (places > 0) & (here == below[inner] + use)
            same = use % CUT_OFF == 0
            options |= {"D": here == below[places] + DELETE, "K": fits & same, "R": fits & ~same}
        letter = next(x for x in EDITS if x in options and options[x].any())
        places = places[options[letter]] - (letter != "D")
        i += letter != "I"
        letters.append(letter)
    return "".join(letters)


def _schema(turns: DataFrame, **columns: DataType) -> StructType:
    return StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *(StructField(n, t) for n, t in columns.items())])


def _filled(turns: DataFrame) -> DataFrame:
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` are the turn numbers missing between the first and the last.  ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault: no text, a role and text seen before, an end without ``.``, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles can't follow each other.  ``cost`` is that of the edits, and
    ``audit`` has a letter for each: K for a kept turn, R for one with another role, D for a deleted and I for an inserted one.

    A null role or text counts as one space, and turns without a number come first.  Rows that share a
    number are taken by role, then text.  Rows without a ``conv_id`` form one conversation.  Other columns are ignored, texts
    count whole, and an empty table gives no rows.
    """
    with_python_workers(turns.sparkSession)
    schema = _schema(turns, **dict.fromkeys(COUNTS, LongType()), audit=StringType())
    arrow = to_arrow_schema(schema)

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
                counts, codes, seen = [0, 0, 0, 0], bytearray(), set()
                illegal = distinct = 0
                first = last = None
                before = ""
                for _, turn, role, text in rows:
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                    inked = text.rstrip(WHITE_SPACE)
                    fault = 1 if not inked else 2 if digest in seen else 0 if inked[-1] in SENTENCE_ENDS else 3
                    seen.add(digest)
                    counts[fault] += 1
                    initial = role[:1]
                    illegal += bool(codes) and before + initial not in LEGAL_STEPS
                    before = initial
                    codes.append(("usa".find(initial or "-") % 4) << 2 | fault)
                cost, audit = (_cheapest_short if len(codes) <= SHORT else _cheapest)(bytes(codes))
                gaps = 0 if first is None else last - first + 1 - distinct
                yield conv_id, gaps, *counts[1:], illegal, cost, audit

        yield from _batches(found(), arrow)

    ordered = _filled(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(inspect, schema)


def _applied(turns: DataFrame, repairs: DataFrame, schema: StructType, made: Callable[[object, Iterator[tuple[str, str]]], Iterator[tuple]]) -> DataFrame:
    """What ``made`` yields for each conversation from its id and its repaired roles and texts.

    The letters of a conversation's edits come ahead of its turns, which then stream by.
    """
    arrow = to_arrow_schema(schema)

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        place = 0
        for letter in next(rows)[-1]:
            _, _, _, role, text = next(rows) if letter != "I" else (None, None, None, "", "")
            if letter == "D":
                continue
            if letter == "K" and role[0] == "s":
                yield role, text
                continue
            yield role if letter == "K" else ("user", "assistant")[place % 2], text
            place += 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_conversation = groupby(_rows(batches), key=itemgetter(0))
        yield from _batches((row for conv_id, rows in by_conversation for row in made(conv_id, repaired(rows))), arrow)

    with_python_workers(turns.sparkSession)
    nothing = F.lit(None)
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(_filled(turns).withColumn("kind", F.lit(1)))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text").mapInArrow(apply, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``repairs`` is what ``find_repairs`` found for the same turns.  A conversation of which nothing is
    left has no rows.
    """
    schema = _schema(turns, place=LongType(), role=StringType(), text=StringType())
    return _applied(turns, repairs, schema, lambda conv_id, rows: ((conv_id, i, *row) for i, row in enumerate(rows)))


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of the repaired ``role:text`` lines, without building the whole text."""

    def digest(conv_id: object, rows: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        total = hashlib.sha256()
        for i, (role, text) in enumerate(rows):
            total.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        yield conv_id, total.hexdigest()

    return _applied(turns, repairs, _schema(turns, repaired_sha256=StringType()), digest)


def repair_report(turns: DataFrame) -> DataFrame:
    """What ``find_repairs`` finds, with the digest of each repaired conversation."""
    repairs = saved(find_repairs(turns), "repairs")
    digests = repaired_digests(turns, repairs).withColumnRenamed("conv_id", "id")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
