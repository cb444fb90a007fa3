"""Search for personal data: certain forms by rule, doubtful ones by a model of format and context.

Generators with high recall propose spans that may overlap.  Those that pass a kind's rule are
always reported.  The others, such as a phone number without its country code or an address
written with "at", are scored by gradient-boosted trees, and reported above a threshold that is
calibrated on rows held out from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import saved, with_python_workers

LEAST_OF_A_CLASS = 50
WANTED_PRECISION = 0.95
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
CONTEXT_CHARS = 40

# Where a pattern has a group ``rest``, only matches with it count.  The others take up a run of letters or
# digits whole, so that a very long run isn't tried again from each of its characters.
RULES = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PROPOSALS = {
    "likely_email": re.compile(r"[A-Za-z0-9._%+-]{2,64}\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?)[A-Za-z0-9-]+)+"),
    "likely_phone": re.compile(r"(?<![0-9.+-])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){2,4}(?![0-9-])"),
    "likely_number": re.compile(r"(?<![0-9.-])[0-9]{9,19}(?![0-9-])"),
}
HINTS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|reach|card|account|iban|ssn|address|ip)\b")
KINDS = [*RULES, *PROPOSALS]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_rule(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in match.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind == "email"


def _features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span; nothing that a rule computes, such as a check digit."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    digits = sum(map(str.isdigit, span))
    around = before + " " + after
    return [
        float(x)
        for x in (
            len(span),
            digits,
            sum(map(str.isalpha, span)),
            sum(map(span.count, " ()-")),
            span.count("."),
            "@" in span or "at" in span,
            span.startswith("+"),
            len(HINTS.findall(before)),
            len(HINTS.findall(after)),
            sum(map(str.isdigit, around)) / (1 + len(around)),
            before[-1:] in ("", " ", "\n"),
            after[:1] in ("", " ", "\n", ",", "."),
        )
    ]


def candidates(text: str) -> Iterator[tuple[str, int, int, bool, list[float]]]:
    """Kind, start, end, whether its rule holds, and features of every proposed span."""
    has_digit = re.search("[0-9]", text) is not None
    for kind, pattern in (RULES | PROPOSALS).items():
        if "(at" not in text and "[at" not in text and "( at" not in text and "[ at" not in text if kind == "likely_email" else "@" not in text if kind == "email" else not has_digit:
            continue
        for match in pattern.finditer(text):
            if "rest" in pattern.groupindex and not match["rest"]:
                continue
            sure = kind in RULES and passes_rule(kind, match[0])
            if sure or len(match[0]) >= 7:
                yield kind, match.start(), match.end(), sure, _features(text, match.start(), match.end())


def _fit(found: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Trees that tell spans which pass their rule from spans of like form which don't.

    Two thirds of all such spans train the trees, and the threshold is set on the rest.  Returns None if there are too few of either to learn from, or if no threshold is precise
    enough on the held-out rows.
    """
    known = found.where(F.col("kind").isin(list(RULES))).select(F.col("sure").cast("double").alias("label"), array_to_vector("features").alias("features"), F.xxhash64("row", "start", "kind").alias("order"))
    known = saved(known, "labelled-spans")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < LEAST_OF_A_CLASS:
        return None
    held_out = F.pmod("order", F.lit(3)) == 0
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(known.where(~held_out))
    scored = model.transform(known.where(held_out)).select("label", vector_to_array("probability")[1].alias("p"))
    precisions = scored.agg(*[F.avg(F.when(F.col("p") >= t, F.col("label"))) for t in THRESHOLDS]).first()
    for threshold, precision in zip(THRESHOLDS, precisions):
        if precision is not None and precision >= WANTED_PRECISION:
            return model, threshold
    return None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``spans``, in order of start and kind.

    A span has a ``kind``, a ``start`` and an ``end`` in characters, the end exclusive.  Kinds
    ``email``, ``ip``, ``card`` and ``phone`` follow fixed rules; kinds that begin with ``likely``
    are the model's, and don't overlap those.  A null text counts as empty; repeated rows are
    searched each; other columns are ignored; an empty table gives no rows.  Texts of any length are
    searched whole, in time with their length.
    """
    with_python_workers(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_()), ("features", pa.list_(pa.float64()))])

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, sure: boolean, features: array<double>>>")
    def search(texts: pa.Array) -> pa.Array:
        names = [f.name for f in span]
        return pa.array([[dict(zip(names, c)) for c in candidates(t)] if t else [] for t in texts.to_pylist()], pa.list_(span))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", search(F.col("text").cast("string")).alias("found"))
    rows = saved(rows, "personal-data-candidates")
    found = rows.where(F.size("found") > 0).select("row", F.explode("found").alias("s")).select("row", "s.*")
    chosen = found.where("sure").select("row", "kind", "start", "end")
    if model := _fit(found):
        trees, threshold = model
        unsure = found.where(F.col("kind").isin(list(PROPOSALS))).withColumn("features", array_to_vector("features"))
        likely = trees.transform(unsure).where(vector_to_array("probability")[1] >= threshold).select("row", "kind", "start", "end")
        taken = chosen.select(F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"))
        apart = (F.col("row") == F.col("r")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end"))
        chosen = chosen.union(likely.join(taken, apart, "left_anti"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    spans = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", order, "kind", "end"))).alias("sorted"))
    spans = spans.select("row", F.transform("sorted", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))
