"""Well-known text (WKT) parsing and writing as Spark expressions.

Geometry values use the struct in :mod:`roadflow.schemas`.  Parsing validates
the whole text with one anchored pattern per kind, then pulls every innermost
coordinate list out with ``regexp_extract_all``; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.numeric import plain_decimal
from roadflow.functions.geometry import let
from roadflow.schemas import GEOMETRY_DDL, WGS84

# Possessive quantifiers keep matching linear in the text length, even on
# long malformed text.
_NUM = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_COORD = rf"{_NUM}\s++{_NUM}"
_LIST = rf"\(\s*+{_COORD}(?:\s*+,\s*+{_COORD})*+\s*+\)"
_LISTS = rf"\(\s*+{_LIST}(?:\s*+,\s*+{_LIST})*+\s*+\)"
_POLYS = rf"\(\s*+{_LISTS}(?:\s*+,\s*+{_LISTS})*+\s*+\)"

# Anchored, case-insensitive pattern of each accepted kind.
PATTERNS = {
    "POINT": rf"(?i)^\s*+POINT\s*+\(\s*+{_COORD}\s*+\)\s*+$",
    "LINESTRING": rf"(?i)^\s*+LINESTRING\s*+{_LIST}\s*+$",
    "MULTILINESTRING": rf"(?i)^\s*+MULTILINESTRING\s*+{_LISTS}\s*+$",
    "POLYGON": rf"(?i)^\s*+POLYGON\s*+{_LISTS}\s*+$",
    "MULTIPOLYGON": rf"(?i)^\s*+MULTIPOLYGON\s*+{_POLYS}\s*+$",
}

LINEAR_KINDS = ("POINT", "LINESTRING", "MULTILINESTRING")
AREAL_KINDS = ("POLYGON", "MULTIPOLYGON")


def _kind_of(text: Column, kinds) -> Column:
    expr = None
    for kind in kinds:
        cond = text.rlike(PATTERNS[kind])
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def keep_parsed(df, expr: Column, name: str):
    """Rows of ``df`` where ``expr`` is not NULL, with it as column ``name``, evaluated once.

    A plain filter on a computed column is pushed below the projection and
    computes the expression twice; a generator over a 0/1-element array is not.
    """
    return df.select("*", F.explode(F.filter(F.array(expr), lambda g: g.isNotNull())).alias(name))


def _parts(text: Column) -> Column:
    """Vertex lists of already validated WKT: split on separators, no per-number regex."""
    lists = F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)

    def vertex(c: Column) -> Column:
        return let(
            F.split(c, r"\s+"),
            lambda xy: F.struct(
                F.element_at(xy, 1).try_cast("double").alias("x"),
                F.element_at(xy, 2).try_cast("double").alias("y"),
            ),
        )

    return F.transform(
        lists, lambda lst: F.transform(F.split(F.regexp_replace(lst, r"^\s+|\s+$", ""), r"\s*,\s*"), vertex)
    )


def parse_wkt(text: Column, srid: int = WGS84, kinds=LINEAR_KINDS, check_degrees: bool | None = None) -> Column:
    """Parse WKT into the geometry struct, or NULL.

    NULL results: NULL, empty, malformed or EMPTY text; a kind not in
    ``kinds``; a line, line part or ring with fewer than two vertices; and, for
    degrees (the default when ``srid`` is 4326), any longitude outside
    [-180, 180] or latitude outside [-90, 90].  The text, its kind and its
    vertex lists are each computed once per row.
    """
    if check_degrees is None:
        check_degrees = srid == WGS84

    def finish(s: Column) -> Column:
        kind, parts = s["kind"], s["parts"]
        ok = F.forall(parts, lambda p: F.size(p) >= 2) | (kind == "POINT")
        if check_degrees:
            ok = ok & F.forall(
                F.flatten(parts),
                lambda v: v["x"].between(-180.0, 180.0) & v["y"].between(-90.0, 90.0),
            )
        geom = F.struct(kind.alias("kind"), F.lit(srid).cast("int").alias("srid"), parts.alias("parts"))
        return F.when(kind.isNotNull() & ok, geom).otherwise(F.lit(None).cast(GEOMETRY_DDL))

    def with_text(t: Column) -> Column:
        return let(
            _kind_of(t, kinds),
            lambda k: let(F.struct(k.alias("kind"), F.when(k.isNotNull(), _parts(t)).alias("parts")), finish),
        )

    return let(text, with_text)


def make_point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """A point geometry, NULL when either coordinate is NULL or not finite."""
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    ok = ok & (F.abs(x) != float("inf")) & (F.abs(y) != float("inf"))
    geom = F.struct(
        F.lit("POINT").alias("kind"),
        F.lit(srid).cast("int").alias("srid"),
        F.array(F.array(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))).alias("parts"),
    )
    return F.when(ok, geom).otherwise(F.lit(None).cast(GEOMETRY_DDL))


def _coord_list(part: Column) -> Column:
    return F.array_join(
        F.transform(part, lambda v: F.concat(plain_decimal(v["x"]), F.lit(" "), plain_decimal(v["y"]))),
        ", ",
    )


def to_wkt(geom: Column) -> Column:
    """Write a geometry struct as WKT with plain shortest decimals; NULL stays NULL.

    Lines and points are written from their parts; polygons write all rings as
    one polygon; multi-points write each point in parentheses.
    """
    kind = geom["kind"]
    parts = geom["parts"]
    wrapped = F.array_join(F.transform(parts, lambda p: F.concat(F.lit("("), _coord_list(p), F.lit(")"))), ", ")
    body = (
        F.when(kind.isin("POINT", "LINESTRING"), F.concat(F.lit("("), _coord_list(parts[0]), F.lit(")")))
        .otherwise(F.concat(F.lit("("), wrapped, F.lit(")")))
    )
    return F.when(geom.isNotNull() & (F.size(parts) > 0), F.concat(kind, F.lit(" "), body))


def point_wkt(x: Column, y: Column) -> Column:
    """'POINT (x y)' with plain shortest decimals; NULL when a coordinate is missing or not finite."""
    return F.concat(F.lit("POINT ("), plain_decimal(x), F.lit(" "), plain_decimal(y), F.lit(")"))
