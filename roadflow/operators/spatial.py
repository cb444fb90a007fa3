"""Spatial table operators over road links (grid metres) and area polygons.

Row-wise predicates and measures are JVM expressions.  Two decisions need a
per-geometry walk and run in vectorised pandas UDFs: whether a line lies
within a polygon (split at ring crossings, classify each piece) and the order
in which multi-line parts chain end to end.

Containment joins never pair every link with every area.  Areas are indexed
by the grid cells their envelope covers; a link is looked up by the one cell
of its first vertex (any area containing the link contains that vertex), so
the join is an equi-join with no fan-out on the link side.  Adaptive
execution broadcasts the cell index when it is small and shuffles both sides
on the cell otherwise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roadflow.functions import geometry as geo
from roadflow.functions import planar
from roadflow.functions.geodesy import convert_coordinate_arrays, convert_points
from roadflow.functions.numeric import is_finite, plain_decimal
from roadflow.functions.text import title_case
from roadflow.functions.wkt import AREAL_KINDS, LINEAR_KINDS, keep_parsed, parse_wkt, to_wkt
from roadflow.schemas import BNG, GEOMETRY_DDL
from roadflow.session import active_session, ship_package

REGION_BOX = (503000.0, 155000.0, 561000.0, 200000.0)
DISTRICT_LAYERS = ("district_borough_unitary", "district_borough_unitary_region")
COUNTY_LAYER = "boundary_line_ceremonial_counties"
DEFAULT_LAYER_ORDER = (COUNTY_LAYER, "district_borough_unitary", "district_borough_unitary_region")
DEFAULT_CELL_M = 2000.0


def parse_grid_lines(text: Column) -> Column:
    return parse_wkt(text, srid=BNG, kinds=LINEAR_KINDS)


def parse_grid_areas(text: Column) -> Column:
    return parse_wkt(text, srid=BNG, kinds=AREAL_KINDS)


# ---------------------------------------------------------------- box filter


def filter_intersects_box(links: DataFrame, box=REGION_BOX, geometry: str = "geometry") -> DataFrame:
    """Links whose geometry shares at least one point with the closed box; columns unchanged."""
    return links.filter(geo.intersects_box(parse_grid_lines(F.col(geometry)), box))


def polygon_meets_box(geom: Column, box) -> Column:
    """A polygon shares a point with the box: an edge or vertex meets it, or the box lies inside."""
    xmin, ymin, _, _ = box

    def body(g: Column) -> Column:
        corner_inside = geo.point_location(F.lit(float(xmin)), F.lit(float(ymin)), g["parts"]) >= 0
        return g.isNotNull() & (geo.intersects_box(g, box) | corner_inside)

    return F.coalesce(geo.let(geom, body), F.lit(False))


# ---------------------------------------------------------------- validity and repair


def _distinct_count(part: Column) -> Column:
    return F.size(F.array_distinct(part))


def is_valid(geom: Column) -> Column:
    """Every line or part has two distinct vertices and every coordinate is finite."""
    finite = F.forall(F.flatten(geom["parts"]), lambda v: is_finite(v["x"]) & is_finite(v["y"]))
    lines_ok = F.when(geom["kind"] == "POINT", F.lit(True)).otherwise(
        F.forall(geom["parts"], lambda p: _distinct_count(p) >= 2)
    )
    return finite & lines_ok


def repaired(geom: Column) -> Column:
    """struct(kind, vertex_count) of the repaired geometry: collapsed lines become points."""
    cleaned = F.filter(
        F.transform(geom["parts"], lambda p: F.filter(p, lambda v: is_finite(v["x"]) & is_finite(v["y"]))),
        lambda p: F.size(p) > 0,
    )
    is_point_kind = geom["kind"] == "POINT"
    lines = F.filter(cleaned, lambda p: ~is_point_kind & (_distinct_count(p) >= 2))
    points = F.filter(cleaned, lambda p: is_point_kind | (_distinct_count(p) < 2))
    n_lines, n_points = F.size(lines), F.size(points)
    kind = (
        F.when((n_lines == 0) & (n_points == 0), F.lit(None).cast("string"))
        .when(n_lines == 0, F.when(n_points == 1, F.lit("POINT")).otherwise(F.lit("MULTIPOINT")))
        .when(n_points > 0, F.lit("GEOMETRYCOLLECTION"))
        .when(n_lines == 1, F.lit("LINESTRING"))
        .otherwise(F.lit("MULTILINESTRING"))
    )
    count = F.aggregate(lines, F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p)) + n_points
    return F.struct(kind.alias("kind"), F.when(kind.isNotNull(), count).alias("vertex_count"))


def repair_geometry(links: DataFrame) -> DataFrame:
    """Validity of each parsed link and what repair turns it into."""
    g = keep_parsed(links.select("id", "geometry"), parse_grid_lines(F.col("geometry")), "g")
    valid = is_valid(F.col("g"))
    rep = repaired(F.col("g"))
    return g.select(
        "id",
        valid.alias("is_valid"),
        F.when(valid, F.col("g.kind")).otherwise(rep["kind"]).alias("repaired_kind"),
        F.when(valid, geo.vertex_count(F.col("g"))).otherwise(rep["vertex_count"]).alias("repaired_vertex_count"),
    )


# ---------------------------------------------------------------- single line


@pandas_udf(T.ArrayType(T.IntegerType()))
def _chain_udf(sx: pd.Series, sy: pd.Series, ex: pd.Series, ey: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(sx, sy, ex, ey):
        if a is None:
            out.append(None)
            continue
        out.append(planar.chain_order(list(zip(a, b)), list(zip(c, d))))
    return pd.Series(out)


def _ends(parts: Column) -> list[Column]:
    """Start and end coordinates of every part, as four flat double arrays."""
    return [
        F.transform(parts, lambda p: F.element_at(p, 1)["x"]),
        F.transform(parts, lambda p: F.element_at(p, 1)["y"]),
        F.transform(parts, lambda p: F.element_at(p, -1)["x"]),
        F.transform(parts, lambda p: F.element_at(p, -1)["y"]),
    ]


def _chained_line(parts: Column, order: Column) -> Column:
    """Vertices of the parts walked in ``order`` (signed 1-based), sharing each joint once."""
    walked = F.transform(
        order,
        lambda k, i: F.slice(
            F.when(k > 0, F.element_at(parts, k)).otherwise(F.reverse(F.element_at(parts, -k))),
            F.when(i == 0, F.lit(1)).otherwise(F.lit(2)),
            F.greatest(F.size(F.element_at(parts, F.abs(k))), F.lit(1)),
        ),
    )
    return F.flatten(walked)


def _longest_part(parts: Column) -> Column:
    best = F.array_max(
        F.transform(parts, lambda p, i: F.struct(geo.part_length(p).alias("len"), (-i).alias("neg"), p.alias("p")))
    )
    return best["p"]


def single_line(geom: Column) -> Column:
    """A line stays; a multi-line chains into one line if it can, else keeps its longest original part.

    Other kinds give NULL.  Chaining runs in a vectorised UDF over part end
    points only when the geometry is a multi-line with several parts.
    """
    ship_package(active_session())
    parts = geom["parts"]
    multi = (geom["kind"] == "MULTILINESTRING") & (F.size(parts) > 1)
    order = _chain_udf(*[F.when(multi, c) for c in _ends(parts)])
    line = (
        F.when(geom["kind"] == "LINESTRING", parts[0])
        .when((geom["kind"] == "MULTILINESTRING") & (F.size(parts) == 1), parts[0])
        .when(multi & order.isNotNull(), _chained_line(parts, order))
        .when(multi, _longest_part(parts))
    )
    return F.when(
        line.isNotNull(),
        F.struct(F.lit("LINESTRING").alias("kind"), geom["srid"].alias("srid"), F.array(line).alias("parts")),
    ).otherwise(F.lit(None).cast(GEOMETRY_DDL))


def describe(geom: Column) -> list[Column]:
    return [
        geom["kind"].alias("kind"),
        geo.vertex_count(geom).alias("vertex_count"),
        geo.planar_length(geom).alias("line_length_m"),
        to_wkt(geom).alias("geometry"),
    ]


def coerce_single_line(links: DataFrame) -> DataFrame:
    """Links parsed as lines or multi-lines, each reduced to one line."""
    g = keep_parsed(links.select("id", "geometry"), parse_wkt(F.col("geometry"), BNG, ("LINESTRING", "MULTILINESTRING")), "g")
    lines = keep_parsed(g.select("id", F.col("g").alias("_g0")), single_line(F.col("_g0")), "g").drop("_g0")
    return lines.select("id", *describe(F.col("g")))


# ---------------------------------------------------------------- lengths


def all_null(df: DataFrame, column: str) -> bool:
    """Whether ``column`` is NULL in every row (one aggregate, one value to the driver)."""
    return df.agg(F.count(column).alias("n")).first()["n"] == 0


def backfill_length(links: DataFrame, mode: str = "whole") -> DataFrame:
    """Lengths from geometry: per row in 'row' mode, or only when the whole column is missing."""
    if mode not in ("whole", "row"):
        raise ValueError("mode is 'whole' or 'row'")
    planar_len = geo.planar_length(parse_grid_lines(F.col("geometry")))
    if mode == "row":
        length = F.coalesce(F.col("length"), planar_len)
    else:
        length = planar_len if all_null(links, "length") else F.col("length")
    return links.select("id", length.alias("length_m"))


# ---------------------------------------------------------------- spatial QA


def qa_counts(parsed: DataFrame, extra: dict | None = None) -> dict[str, int]:
    """Input rows, NULL geometries, invalid rows and rows that are not lines, in one pass.

    ``extra`` adds named count expressions to the same pass.
    """
    g = F.col("g")
    more = [expr.alias(name) for name, expr in (extra or {}).items()]
    row = parsed.agg(
        *more,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(g.isNull()).alias("null_geometry"),
        F.count_if(g.isNotNull() & ~is_valid(g)).alias("invalid_rows"),
        F.count_if(g.isNotNull() & (~is_valid(g) | ~g["kind"].isin("LINESTRING", "MULTILINESTRING"))).alias(
            "not_line"
        ),
        F.count(F.col("length")).alias("lengths_present"),
    ).first()
    return row.asDict()


def spatial_qa(
    links: DataFrame,
    keep: list[str] | None = None,
    counts: dict | None = None,
    parsed: str | None = None,
    extra_counts: dict | None = None,
) -> DataFrame:
    """Drop missing shapes; if any shape is invalid, drop invalid and non-line rows and reduce to one line.

    ``length_m`` is ``length`` unless that is NULL in every input row; then
    it is the planar length of the final geometry.  ``keep`` names extra
    columns to carry through; ``counts`` receives the QA counts.  With
    ``parsed`` naming a column that already holds the parsed geometry, the
    WKT is not parsed again.
    """
    keep = keep or []
    if parsed is None:
        with_g = links.withColumn("g", parse_grid_lines(F.col("geometry")))
        present = keep_parsed(links, parse_grid_lines(F.col("geometry")), "g")
    else:
        with_g = links.withColumnRenamed(parsed, "g") if parsed != "g" else links
        present = with_g.filter(F.col("g").isNotNull())
    stats = qa_counts(with_g, extra_counts)
    if counts is not None:
        counts.update(stats)
    if stats["invalid_rows"] > 0:
        present = present.filter(is_valid(F.col("g")) & F.col("g.kind").isin("LINESTRING", "MULTILINESTRING"))
        # Materialise the merged line as its own column, so later lambdas read
        # it instead of having the UDF-backed merge inlined into them.
        present = keep_parsed(present.withColumnRenamed("g", "_g0"), single_line(F.col("_g0")), "g").drop("_g0")
    length = geo.planar_length(F.col("g")) if stats["lengths_present"] == 0 else F.col("length")
    return present.select(*keep, "id", "name_1", "road_classification", length.alias("length_m"), "g")


def road_spatial_qa(links: DataFrame, counts: dict | None = None) -> DataFrame:
    out = spatial_qa(links, counts=counts)
    return out.select("id", "name_1", "road_classification", "length_m", *describe(F.col("g")))


# ---------------------------------------------------------------- areas


def areas_from_boundaries(boundaries: DataFrame, layers=("district_borough_unitary",)) -> DataFrame:
    """Area polygons of the given layers whose geometry parses: boundary_id, name, geom."""
    rows = boundaries.filter(F.col("layer").isin(*layers)).select("boundary_id", "name", "geometry")
    return keep_parsed(rows, parse_grid_areas(F.col("geometry")), "geom").select("boundary_id", "name", "geom")


# Area sets with at most this many vertices are handed to the within-test as a
# broadcast (about 16 bytes per vertex); larger sets travel with the join.
BROADCAST_AREA_VERTICES = 4_000_000


def cell_index(areas: DataFrame, cell_m: float = DEFAULT_CELL_M, with_rings: bool = True) -> DataFrame:
    """cell -> candidate areas whose envelope covers the cell (ids and envelopes, rings if asked)."""
    env = areas.withColumn("env", geo.envelope(F.col("geom")))
    cx0, cx1 = F.floor(F.col("env.xmin") / cell_m), F.floor(F.col("env.xmax") / cell_m)
    cy0, cy1 = F.floor(F.col("env.ymin") / cell_m), F.floor(F.col("env.ymax") / cell_m)
    cells = env.select(
        "boundary_id",
        "name",
        "geom",
        "env",
        F.explode(F.sequence(cx0, cx1)).alias("cx"),
        F.sequence(cy0, cy1).alias("_ys"),
    ).select("*", F.explode("_ys").alias("cy")).drop("_ys")
    fields = [F.col("boundary_id"), F.col("name"), F.col("env")]
    if with_rings:
        fields.append(F.col("geom.parts").alias("rings"))
    return cells.groupBy("cx", "cy").agg(F.collect_list(F.struct(*fields)).alias("cands"))


def _cell_of(x: Column, y: Column, cell_m: float) -> list[Column]:
    return [F.floor(x / cell_m).alias("cx"), F.floor(y / cell_m).alias("cy")]


@pandas_udf(T.ArrayType(T.IntegerType()))
def _within_udf(
    xs: pd.Series, ys: pd.Series, sizes: pd.Series, rxs: pd.Series, rys: pd.Series, rsizes: pd.Series, per: pd.Series
) -> pd.Series:
    out = []
    for x, y, n, rx, ry, rn, k in zip(xs, ys, sizes, rxs, rys, rsizes, per):
        if x is None or k is None or len(k) == 0:
            out.append([])
            continue
        parts = planar.split_parts(x, y, n)
        rings = planar.split_parts(rx, ry, rn)
        hits, start = [], 0
        for i, count in enumerate(k):
            if planar.line_within(parts, rings[start : start + int(count)]):
                hits.append(i + 1)
            start += int(count)
        out.append(hits)
    return pd.Series(out)


def _broadcast_within_udf(rings_by_id):
    """The within-test reading area rings from a broadcast ``{boundary_id: [(xs, ys), ...]}``."""

    def run(xs: pd.Series, ys: pd.Series, sizes: pd.Series, ids: pd.Series) -> pd.Series:
        table = rings_by_id.value
        out = []
        for x, y, n, k in zip(xs, ys, sizes, ids):
            if x is None or k is None or len(k) == 0:
                out.append([])
                continue
            parts = planar.split_parts(x, y, n)
            out.append([i + 1 for i, b in enumerate(k) if planar.line_within(parts, table[int(b)])])
        return pd.Series(out)

    return pandas_udf(run, T.ArrayType(T.IntegerType()))


def area_rings_if_small(areas: DataFrame, limit: int = BROADCAST_AREA_VERTICES):
    """``{boundary_id: rings}`` when the areas hold at most ``limit`` vertices in total, else None.

    Areas are streamed to the driver partition by partition and the read
    stops as soon as the running vertex count passes ``limit``, so the driver
    never holds more than the budget.
    """
    table, total = {}, 0
    rows = areas.select("boundary_id", "geom.parts", F.size(F.flatten(F.col("geom.parts"))).alias("n"))
    for r in rows.toLocalIterator():
        total += r.n or 0
        if total > limit:
            return None
        table[int(r.boundary_id)] = [
            (np.asarray([v.x for v in ring], dtype=float), np.asarray([v.y for v in ring], dtype=float)) for ring in r.parts
        ]
    return table


def _flat(parts: Column) -> list[Column]:
    """A parts array as flat x and y arrays plus the size of each part."""
    return [
        F.flatten(F.transform(parts, lambda p: F.transform(p, lambda v: v["x"]))),
        F.flatten(F.transform(parts, lambda p: F.transform(p, lambda v: v["y"]))),
        F.transform(parts, lambda p: F.size(p)),
    ]


def _within_hits(parts: Column, cands: Column) -> Column:
    ship_package(active_session())
    rings = F.flatten(F.transform(cands, lambda c: c["rings"]))
    per = F.transform(cands, lambda c: F.size(c["rings"]))
    return _within_udf(*_flat(parts), *_flat(rings), per)


def _covers(env: Column, link_env: Column) -> Column:
    return (
        (env["xmin"] <= link_env["xmin"])
        & (env["ymin"] <= link_env["ymin"])
        & (env["xmax"] >= link_env["xmax"])
        & (env["ymax"] >= link_env["ymax"])
    )


def join_within(links: DataFrame, areas: DataFrame, cell_m: float = DEFAULT_CELL_M, geom: str = "g") -> DataFrame:
    """Each link row once per containing area (``boundary_id``, ``area_name``), or once with NULLs.

    A small area set (checked by vertex count) is broadcast to the
    within-test once, so the cell index carries only ids and envelopes;
    a large one travels with the join instead.
    """
    spark = active_session()
    areas = areas.persist()
    rings = area_rings_if_small(areas)
    index = cell_index(areas, cell_m, with_rings=rings is None)
    first = F.col(geom)["parts"][0][0]
    keyed = links.withColumn("_env", geo.envelope(F.col(geom))).select(
        "*", *_cell_of(first["x"], first["y"], cell_m)
    )
    joined = keyed.join(index, ["cx", "cy"], "left").drop("cx", "cy")
    cands = F.filter(F.coalesce(F.col("cands"), F.array()), lambda c: _covers(c["env"], F.col("_env")))
    narrowed = joined.withColumn("cands", cands)
    if rings is None:
        hits = _within_hits(F.col(geom)["parts"], F.col("cands"))
    else:
        ship_package(spark)
        udf = _broadcast_within_udf(spark.sparkContext.broadcast(rings))
        hits = udf(*_flat(F.col(geom)["parts"]), F.transform(F.col("cands"), lambda c: c["boundary_id"]))
    matched = narrowed.withColumn("_hits", F.transform(hits, lambda k: F.element_at(F.col("cands"), k)))
    return (
        matched.select("*", F.explode_outer("_hits").alias("_hit"))
        .withColumn("boundary_id", F.col("_hit.boundary_id"))
        .withColumn("area_name", F.col("_hit.name"))
        .drop("_hit", "_hits", "cands", "_env")
    )


def spatial_join_within(links: DataFrame, areas: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """Left join of parsed links to the areas that wholly contain them: id, boundary_id, name."""
    parsed = keep_parsed(links.select("id", "geometry"), parse_grid_lines(F.col("geometry")), "g").drop("geometry")
    return join_within(parsed, areas, cell_m).select("id", "boundary_id", F.col("area_name").alias("name"))


def points_within_areas(points: DataFrame, areas: DataFrame, x: str, y: str, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """Each point row once per area whose interior holds it, or once with NULLs; all in the JVM."""
    index = cell_index(areas, cell_m)
    keyed = points.select("*", *_cell_of(F.col(x).cast("double"), F.col(y).cast("double"), cell_m))
    joined = keyed.join(index, ["cx", "cy"], "left").drop("cx", "cy")
    px, py = F.col(x).cast("double"), F.col(y).cast("double")
    inside = F.filter(
        F.coalesce(F.col("cands"), F.array()), lambda c: geo.point_location(px, py, c["rings"]) == 1
    )
    return (
        joined.select("*", F.explode_outer(inside).alias("_hit"))
        .withColumn("boundary_id", F.col("_hit.boundary_id"))
        .withColumn("area_name", F.col("_hit.name"))
        .drop("_hit", "cands")
    )


# ---------------------------------------------------------------- boundary layers


def filter_named_areas(boundaries: DataFrame, lookup: DataFrame, layers=DISTRICT_LAYERS) -> DataFrame:
    """District boundaries whose title-cased name is a lookup area; borough is that title-cased name."""
    names = lookup.select(title_case(F.col("borough")).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    rows = boundaries.filter(F.col("layer").isin(*layers)).withColumn("borough", title_case(F.col("name")))
    return rows.join(names, rows["borough"] == names["_t"], "left_semi").select("boundary_id", "layer", "name", "borough")


# ---------------------------------------------------------------- coordinate systems

_COORD_PAIR = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s+[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def convert_wkt_text(text: Column, to_srid: int) -> Column:
    """Rewrite every coordinate pair of WKT text in another system, keeping all structure.

    The text is split around its coordinate pairs; the pairs are converted in
    one vectorised call and put back between the unchanged separators, so
    ring and part order, parentheses and vertex order are preserved.
    """
    pairs = F.regexp_extract_all(text, F.lit(f"({_COORD_PAIR})"), 1)
    seps = F.split(text, _COORD_PAIR, -1)
    xs = F.transform(pairs, lambda p: F.element_at(F.split(F.trim(p), r"\s+"), 1).try_cast("double"))
    ys = F.transform(pairs, lambda p: F.element_at(F.split(F.trim(p), r"\s+"), 2).try_cast("double"))
    converted = convert_coordinate_arrays(F.when(text.isNotNull(), xs), F.when(text.isNotNull(), ys), to_srid)

    def weave(c: Column) -> Column:
        texts = F.transform(
            c["x"], lambda vx, i: F.concat(plain_decimal(vx), F.lit(" "), plain_decimal(F.element_at(c["y"], i + 1)))
        )
        woven = F.transform(seps, lambda s, i: F.concat(s, F.coalesce(F.try_element_at(texts, i + 1), F.lit(""))))
        return F.array_join(woven, "")

    return geo.let(converted, weave)


def normalize_crs(boundaries: DataFrame) -> DataFrame:
    """Parseable polygons in the grid: unlabelled rows labelled, degree rows converted, others rejected."""
    srid = F.col("srid")
    bad = srid.isNotNull() & ~srid.isin(BNG, 4326)
    checked = boundaries.withColumn(
        "srid",
        F.when(
            bad,
            F.raise_error(F.concat(F.lit("unsupported coordinate system for boundary_id "), F.col("boundary_id").cast("string"))),
        ).otherwise(srid),
    )
    geometry = F.when(F.col("srid") == 4326, convert_wkt_text(F.col("geometry"), BNG)).otherwise(F.col("geometry"))
    parseable = parse_wkt(F.col("geometry"), srid=BNG, kinds=AREAL_KINDS, check_degrees=False).isNotNull()
    return checked.filter(parseable).select(
        "boundary_id", "layer", "name", F.lit(BNG).cast("bigint").alias("srid"), geometry.alias("geometry")
    )


def resolve_boundaries(
    boundaries: DataFrame, lookup: DataFrame, box=REGION_BOX, layer_order=DEFAULT_LAYER_ORDER
) -> DataFrame:
    """The first layer (in ``layer_order``) yielding any candidate polygon: boundary_id, borough, geometry.

    The county layer's candidates are polygons meeting the box; a district
    layer's are its rows that match the lookup names.  Each candidate set is
    tested with a one-row probe; no layer yielding a polygon is an error.
    """
    grid = normalize_crs(boundaries)
    for layer in layer_order:
        rows = grid.filter(F.col("layer") == layer)
        if layer in DISTRICT_LAYERS:
            named = filter_named_areas(rows, lookup, layers=(layer,)).select("boundary_id")
            cands = rows.join(named, "boundary_id", "left_semi")
        else:
            cands = rows.filter(polygon_meets_box(parse_grid_areas(F.col("geometry")), box))
        if not cands.isEmpty():
            return cands.select("boundary_id", title_case(F.col("name")).alias("borough"), "geometry")
    raise ValueError(f"no boundary layer yields a polygon (tried {', '.join(layer_order)})")


def vertices_wgs84(links: DataFrame) -> DataFrame:
    """One row per vertex of each parseable link, converted from the grid to longitude/latitude."""
    g = keep_parsed(links.select("id", "geometry"), parse_grid_lines(F.col("geometry")), "g")
    parts = g.select("id", F.posexplode("g.parts").alias("part_pos", "part"))
    verts = parts.select("id", "part_pos", F.posexplode("part").alias("vertex_pos", "v"))
    w = convert_points(F.col("v.x"), F.col("v.y"), 4326)
    return verts.select(
        "id",
        (F.col("part_pos") + 1).cast("bigint").alias("part_no"),
        (F.col("vertex_pos") + 1).cast("bigint").alias("vertex_no"),
        w.alias("_w"),
    ).select("id", "part_no", "vertex_no", F.col("_w.x").alias("longitude"), F.col("_w.y").alias("latitude"))
