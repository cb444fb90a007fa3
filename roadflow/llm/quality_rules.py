"""Quality rules for web text: repetition, length, and distance from how a language normally looks.

The references are the mean character-class and common-word histograms of each language in the
corpus itself.  A document is compared with every reference, and the nearest one decides, so mixed-up
labels do no harm.  Documents labelled with a language that has no reference, or mostly in letters
other than Latin ones, are not compared.  No text is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import saved

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 60
MAX_CLASS_DISTANCE = 0.25
# Share of the distance that a text without any common word has to the nearest reference.
MAX_WORD_DISTANCE_SHARE = 0.85

SPACE = r"[\x20\x09-\x0D]"

# Character classes, each as a pattern for the characters that it holds; the rest is "other".
CLASSES = {
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "digit": r"[0-9]",
    "space": SPACE,
    "sentence": r"""[.,;:!?'"()-]""",
}

# Letters and their marks in scripts other than that of the languages below.
OTHER_SCRIPTS = r"[\x{250}-\x{10FFFF}&&[\p{L}\p{M}]&&[^\p{IsLatin}]]"

# The commonest words of each language's running text.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "nicht"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def _repeated_words(tokens: Column, size: int = WINDOW) -> Column:
    """How many words lie in runs of ``size`` words that occur twice or more in the text.

    Nearly every text has only distinct runs, which their hashes show; the exact search, by
    sorting the runs themselves, is for the others.
    """
    positions = lambda t: F.when(F.size(t) >= size, F.sequence(F.lit(0), F.size(t) - size)).otherwise(F.array().cast("array<int>"))

    def search(t: Column) -> Column:
        runs = F.transform(positions(t), lambda i: F.struct(F.array_join(F.slice(t, i + 1, size), " ").alias("run"), i.alias("at")))

        def starts(r: Column) -> Column:
            same = lambda x, j: F.get(r, j)["run"].eqNullSafe(x["run"])
            return F.array_sort(F.transform(F.filter(r, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        covered = lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - at, F.lit(size)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )
        return _bound(_bound(F.array_sort(runs), starts), covered)

    def count(t: Column) -> Column:
        def runs_differ(h: Column) -> Column:
            hashes = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
            return _bound(hashes, lambda r: F.size(F.array_distinct(r)) == F.size(r))

        distinct = _bound(F.transform(t, lambda w: F.xxhash64(w)), runs_differ)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(search(t))

    return _bound(tokens, count)


def _class_counts(length: Column, rest: Column) -> Column:
    """Characters by class, of a text with ``length`` characters and ``rest`` without its small letters."""
    counts = [length - F.length(rest)]
    counts += [F.regexp_count(rest, F.lit(p)) for name, p in CLASSES.items() if name != "lower"]
    other = length - reduce(lambda a, b: a + b, counts)
    return F.array(*[c.cast("double") for c in [*counts, other]])


def _common_counts(tokens: Column) -> Column:
    """How often each word of ``COMMON_WORDS`` occurs, by language, and all other words last."""
    known = sorted({w for some in COMMON_WORDS.values() for w in some})
    found = F.filter(tokens, lambda w: w.isin(known))

    def count(joined: Column) -> Column:
        size = F.octet_length(joined)
        times = {w: (size - F.octet_length(F.replace(joined, F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2) for w in known}
        total = F.size(tokens).cast("double")
        by_language = []
        for some in COMMON_WORDS.values():
            own = [times[w] for w in some]
            by_language.append(F.array(*own, total - reduce(lambda a, b: a + b, own)))
        return F.array(*by_language)

    return _bound(F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" ")), count)


def _measured(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` as a struct ``doc``, the language, and the counts that the rules need."""
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), lang.alias("lang"), whole.alias("body"))
    df = df.withColumns({"tokens": words(F.col("body")), "rest": F.regexp_replace("body", CLASSES["lower"] + "+", "")})
    classes, chars = _class_counts(F.length("body"), F.col("rest")), F.length("body").cast("long")
    df = df.withColumns({"classes": classes, "chars": chars, "n_words": F.size("tokens").cast("long")})
    inked = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return df.select(
        "doc",
        "lang",
        "classes",
        "chars",
        "n_words",
        _common_counts(F.col("tokens")).alias("common"),
        (F.col("chars") - F.get("classes", F.lit(list(CLASSES).index("space")))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(OTHER_SCRIPTS)).cast("long").alias("n_other_script"),
        F.regexp_count("rest", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bound(inked, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("tokens")).alias("n_repeat_words"),
    )


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; NULL where there is nothing to count."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _bound(total, lambda t: F.when(t > 0, F.transform(counts, lambda c: c / t)))


def _language_references(measured: DataFrame) -> list[tuple[str, list[float], list[float]]]:
    """For each known language, the mean class shares and common-word shares of its documents.

    Documents too short to judge are left out.  The result has at most one entry for each
    language of ``COMMON_WORDS``, so it is small whatever the corpus.
    """
    lang = F.col("lang")
    sized = measured.where((F.col("chars") >= MIN_CHARS_FOR_CLASSES) & (F.col("n_words") >= MIN_WORDS_FOR_COMMON))
    found = []
    n_classes = len(CLASSES) + 1
    number = F.array_position(F.array(*[F.lit(x) for x in COMMON_WORDS]), lang).cast("int")
    shares = sized.select(lang.alias("lang"), _shares(F.col("classes")).alias("c"), _shares(F.get("common", number - 1)).alias("w"))
    n_words = {name: len(some) + 1 for name, some in COMMON_WORDS.items()}
    means = [F.avg(F.get("c", F.lit(i))).alias(f"c{i}") for i in range(n_classes)]
    means += [F.avg(F.get("w", F.lit(i))).alias(f"w{i}") for i in range(max(n_words.values()))]
    for row in shares.where(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(*means).collect():
        found.append((row["lang"], [row[f"c{i}"] for i in range(n_classes)], [row[f"w{i}"] for i in range(n_words[row["lang"]])]))
    return sorted(found)


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance in bits, from 0 for equal to 1 for disjoint histograms."""

    def part(p: Column, q: float) -> Column:
        middle = (p + q) / 2
        own = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        return own + (F.lit(q) * F.log2(F.lit(q) / middle) if q > 0 else F.lit(0.0))

    total = reduce(lambda a, b: a + b, [part(F.get(shares, F.lit(i)), q) for i, q in enumerate(reference)])
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _max_word_distance(references: list[list[float]]) -> float:
    """The limit for common words: below the distance of a text without any, whatever its language."""

    def without_common(reference: list[float]) -> float:
        # Only the last share, of all other words, is held by both; the others count in full.
        rest = reference[-1]
        middle = (1 + rest) / 2
        return math.sqrt(max(0.0, (1 - rest - math.log2(middle) + (rest * math.log2(rest / middle) if rest > 0 else 0.0)) / 2))

    return MAX_WORD_DISTANCE_SHARE * min(map(without_common, references))


def judge_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs``, all by default, and a struct ``quality`` with the verdict.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` marks texts with under 20 words or over 30 % repeated words, and ``kept`` the
    texts that pass every rule.  The distances are NULL, and don't count against a text, where it
    is too short for its histogram to mean anything or where its language or script has no
    reference.  A text without a label is compared if its letters are mostly Latin.  A null text
    counts as empty and fails; repeated rows get the same verdict; an empty table stays empty.

    The measures are written once, with the columns ``carry``, and serve both steps.  A filter on
    the verdict would otherwise be pushed below them and measure each text several times.
    """
    carry = docs.columns if carry is None else carry
    df = saved(_measured(docs, carry), "quality-measures")
    references = _language_references(df)
    class_distance, word_distance = F.lit(None).cast("double"), F.lit(None).cast("double")
    max_word_distance = 0.0
    if references:
        max_word_distance = _max_word_distance([common for _, _, common in references])
        order = list(COMMON_WORDS)
        by_class = lambda shares: F.array_min(F.array(*[_distance(shares, classes) for _, classes, _ in references]))

        def by_language(name: str, common: list[float]) -> Column:
            return _bound(_shares(F.get("common", F.lit(order.index(name)))), lambda shares: _distance(shares, common))

        by_word = F.array_min(F.array(*[by_language(name, common) for name, _, common in references]))
        label = F.regexp_extract(F.lower("lang"), "^[a-z]*", 0)  # without a region, as in en-GB
        known = F.coalesce(label.isin("", *[name for name, _, _ in references]), F.lit(True))
        comparable = known & (2 * F.col("n_other_script") <= F.col("word_chars"))
        class_distance = F.when(comparable & (F.col("chars") >= MIN_CHARS_FOR_CLASSES), _bound(_shares(F.col("classes")), by_class))
        word_distance = F.when(comparable & (F.col("n_words") >= MIN_WORDS_FOR_COMMON), by_word)
    df = df.withColumns({"class_distance": class_distance, "word_distance": word_distance})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    odd = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    df = df.withColumns({"base_failed": failed, "kept": ~failed & ~odd})
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    columns = [F.col(f"doc.`{c}`") for c in carry if c != "quality"]
    return df.select(*columns, F.struct(*names).alias("quality"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, as they are.

    Only ids and verdicts are written on the way.  A rejected row is found again by its id and a hash of its text and
    language, so rows that share an id are judged one by one, and rows without an id as well.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    row_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(lang, F.lit("")))
    judged = judge_documents(docs.select("doc_id", "text", lang.alias("lang"), row_hash.alias("row_hash")), carry=["doc_id", "row_hash"])
    rejected = judged.where("NOT quality.kept").select(F.col("doc_id").alias("rejected_id"), F.col("row_hash").alias("rejected_hash")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (row_hash == F.col("rejected_hash")), "left_anti")
