"""Search for credentials in texts: certain ones by their form, doubtful ones by their company.

A secret rarely stands alone: an access identifier, the secret and the endpoint that takes them
come within a few lines.  So besides the forms that are reported wherever they occur, texts are
searched for weaker parts of each role, and such a part is reported only if a part of a
complementary role lies in the same scope.  The two must be different strings: the path of a web
address may look like a secret, but it confirms nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadflow.llm.storage import saved

SCOPE_CHARS = 400

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# kind: pattern, the group whose length counts, its least length
CERTAIN = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "identifier": (r"""(?i:access_?key_?id|client_?id|user_?name|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 8),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    "endpoint": (r"""(?i:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""", 0, 10),
}
ORDER = [*CERTAIN, *WEAK]
SECRETS = ["assign", "hex", "opaque"]


def _matches(text: Column, kind: str) -> Column:
    """The matches of a kind: how many characters lie before each since the last one, and its length.

    Splitting a text at a pattern gives the stretches between its matches, so both together
    give the places without any function that reports places.
    """
    pattern, group, least = (CERTAIN | WEAK)[kind]
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.zip_with(found, value, lambda m, v: F.struct(F.length(m).alias("length"), (F.length(v) >= least).alias("ok")))
    rows = F.zip_with(
        F.slice(gaps, 1, F.size(found)),
        rows,
        lambda g, m: F.struct(F.lit(ORDER.index(kind)).alias("kind"), F.length(g).alias("gap"), m["length"].alias("length"), m["ok"].alias("ok")),
    )
    return F.when(text.rlike(pattern), rows)


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and ``spans``, in order of start and kind.

    A span has a ``kind``, a ``start`` and an ``end`` in characters, the end exclusive.  Kinds
    ``assign``, ``access`` and ``hex`` are always reported; ``identifier``, ``opaque`` and
    ``endpoint`` only within 400 characters of a complementary part.  A null text counts as empty;
    repeated rows are searched each; other columns are ignored; an empty table gives no rows.  Texts of
    any length are searched whole.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<kind:int,gap:int,length:int,ok:boolean>>")
    matches = F.concat(*[F.coalesce(_matches(F.col("body"), kind), none) for kind in ORDER])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("body"))
    rows = saved(rows.select("row", "doc_id", matches.alias("matches")), "credential-matches")

    each = rows.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("n", "m")).select("row", "n", "m.*")
    so_far = W.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap").cast("long") + F.col("length")).over(so_far)
    parts = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("ok").drop("n", "gap", "length", "ok")
    parts = parts.withColumn("kind", F.get(F.array(*map(F.lit, ORDER)), F.col("kind")))

    certain = F.col("kind").isin(list(CERTAIN))
    linked = _with_partner(_with_overlap(parts))
    spans = linked.where(certain | F.col("linked")).withColumn("order", F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind")))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("found"))
    spans = spans.select("row", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def _with_overlap(parts: DataFrame) -> DataFrame:
    """``parts`` with ``secret``, their role, and ``within``: whether a secret overlaps a part of the other role."""
    secret = F.col("kind").isin(SECRETS)
    up_to, from_on = W.partitionBy("row").orderBy("start"), W.partitionBy("row").orderBy(F.desc("start"))
    reached, following = F.max(F.when(~secret, F.col("end"))).over(up_to), F.min(F.when(~secret, F.col("start"))).over(from_on)
    within = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return parts.withColumns({"secret": secret, "within": secret & within})


def _with_partner(parts: DataFrame) -> DataFrame:
    """``parts`` with ``linked``: whether a part of the other role starts within the scope.

    Secrets that overlap such a part are linked with nothing.

    An interval join in cells as wide as the scope.  A part can only have partners in its own
    cell and the two beside it, and of those the nearest decides, so each cell is reduced to its
    first and last start in each role before the join: no pairs, however many parts a text has.
    """
    scope = F.lit(SCOPE_CHARS)
    parts = parts.withColumn("cell", F.floor(F.col("start") / scope))
    bounds = parts.where(~F.col("within")).groupBy("row", "cell", "secret").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = bounds.select("row", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])).alias("cell"), (~F.col("secret")).alias("secret"), "first", "last")
    near = near.groupBy("row", "cell", "secret").agg(F.collect_list(F.struct("first", "last")).alias("partners"))
    close = lambda p: (F.abs(p["first"] - F.col("start")) <= scope) | (F.abs(p["last"] - F.col("start")) <= scope) | F.col("start").between(p["first"], p["last"])
    return parts.join(near, ["row", "cell", "secret"], "left").withColumn("linked", ~F.col("within") & F.coalesce(F.exists("partners", close), F.lit(False)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
