"""Geometry measures and predicates as Spark higher-order expressions.

All functions take and return Columns over the geometry struct of
:mod:`roadflow.schemas`, so they run inside the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def part_edges(part: Column) -> Column:
    """Consecutive vertex pairs of one vertex list, as struct(a, b)."""
    n = F.size(part)
    return F.transform(
        F.slice(part, 2, F.greatest(n - 1, F.lit(0))),
        lambda v, i: F.struct(part[i].alias("a"), v.alias("b")),
    )


def edges(parts: Column) -> Column:
    """All edges of all parts, in order."""
    return F.flatten(F.transform(parts, part_edges))


def vertex_count(geom: Column) -> Column:
    return F.aggregate(geom["parts"], F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p))


def planar_length(geom: Column) -> Column:
    """Sum of Euclidean edge lengths over all parts; 0 for a point, NULL for NULL."""
    return F.aggregate(
        edges(geom["parts"]),
        F.lit(0.0),
        lambda acc, e: acc + F.hypot(e["b"]["x"] - e["a"]["x"], e["b"]["y"] - e["a"]["y"]),
    )


def part_length(part: Column) -> Column:
    return F.aggregate(
        part_edges(part),
        F.lit(0.0),
        lambda acc, e: acc + F.hypot(e["b"]["x"] - e["a"]["x"], e["b"]["y"] - e["a"]["y"]),
    )


def _unit_vector(v: Column) -> Column:
    lon = F.radians(v["x"])
    lat = F.radians(v["y"])
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def _arc_moment(e: Column) -> Column:
    """Arc length times the unit vector of the arc midpoint, for edge struct(a, b) of unit vectors."""
    a, b = e["a"], e["b"]

    def body(s: Column) -> Column:
        # s: struct(cx, cy, cz, sx, sy, sz) with cross = a x b and sum = a + b
        cross_norm = F.sqrt(s["cx"] * s["cx"] + s["cy"] * s["cy"] + s["cz"] * s["cz"])
        dot = a["x"] * b["x"] + a["y"] * b["y"] + a["z"] * b["z"]
        theta = F.atan2(cross_norm, dot)
        sum_norm = F.sqrt(s["sx"] * s["sx"] + s["sy"] * s["sy"] + s["sz"] * s["sz"])
        scale = F.when(theta == 0.0, F.lit(0.0)).otherwise(F.try_divide(theta, sum_norm))
        return F.struct(
            (s["sx"] * scale).alias("x"), (s["sy"] * scale).alias("y"), (s["sz"] * scale).alias("z")
        )

    return let(
        F.struct(
            (a["y"] * b["z"] - a["z"] * b["y"]).alias("cx"),
            (a["z"] * b["x"] - a["x"] * b["z"]).alias("cy"),
            (a["x"] * b["y"] - a["y"] * b["x"]).alias("cz"),
            (a["x"] + b["x"]).alias("sx"),
            (a["y"] + b["y"]).alias("sy"),
            (a["z"] + b["z"]).alias("sz"),
        ),
        body,
    )


def sphere_centroid(geom: Column) -> Column:
    return let(geom, _sphere_centroid)


def _sphere_centroid(geom: Column) -> Column:
    """Length-weighted centroid of a longitude/latitude geometry on the sphere.

    Every edge is a great-circle arc; the centroid points along the sum of arc
    length times the arc-midpoint unit vector.  A point is its own centroid,
    and a geometry whose edges all have zero length gives its first vertex.
    Returns struct(latitude, longitude) in degrees, longitude in (-180, 180];
    NULL for a NULL geometry.
    """
    unit_parts = F.transform(geom["parts"], lambda p: F.transform(p, _unit_vector))
    zero = F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("z"))
    total = F.aggregate(
        edges(unit_parts),
        zero,
        lambda acc, e: let(
            _arc_moment(e),
            lambda m: F.struct(
                (acc["x"] + m["x"]).alias("x"), (acc["y"] + m["y"]).alias("y"), (acc["z"] + m["z"]).alias("z")
            ),
        ),
    )
    first = geom["parts"][0][0]

    def finish(t: Column) -> Column:
        degenerate = (t["x"] == 0.0) & (t["y"] == 0.0) & (t["z"] == 0.0)
        lat = F.degrees(F.atan2(t["z"], F.sqrt(t["x"] * t["x"] + t["y"] * t["y"])))
        lon = F.degrees(F.atan2(t["y"], t["x"]))
        lon = F.when(lon == -180.0, F.lit(180.0)).otherwise(lon)
        use_first = degenerate | (geom["kind"] == "POINT")
        first_lon = F.when(first["x"] == -180.0, F.lit(180.0)).otherwise(first["x"])
        return F.struct(
            F.when(use_first, first["y"]).otherwise(lat).alias("latitude"),
            F.when(use_first, first_lon).otherwise(lon).alias("longitude"),
        )

    return F.when(geom.isNotNull(), let(total, finish))


def envelope(geom: Column) -> Column:
    """struct(xmin, ymin, xmax, ymax) of all vertices."""
    return let(F.flatten(geom["parts"]), _envelope)


def _envelope(verts: Column) -> Column:
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def _segment_meets_box(e: Column, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Closed segment vs closed box, by separating axes (x, y and the segment normal)."""
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    overlap = (
        (F.least(ax, bx) <= xmax)
        & (F.greatest(ax, bx) >= xmin)
        & (F.least(ay, by) <= ymax)
        & (F.greatest(ay, by) >= ymin)
    )
    dx, dy = bx - ax, by - ay

    def side(cx: float, cy: float) -> Column:
        return dx * (F.lit(cy) - ay) - dy * (F.lit(cx) - ax)

    sides = [side(xmin, ymin), side(xmin, ymax), side(xmax, ymin), side(xmax, ymax)]
    straddle = (F.least(*sides) <= 0.0) & (F.greatest(*sides) >= 0.0)
    return overlap & straddle


def intersects_box(geom: Column, box) -> Column:
    """True when the geometry shares at least one point with the closed box.

    A vertex inside or on the border counts, and so does an edge that crosses
    or touches the border with no vertex inside.  NULL geometry gives false.
    """
    xmin, ymin, xmax, ymax = (float(v) for v in box)

    def body(parts: Column) -> Column:
        vertex_in = F.exists(
            F.flatten(parts),
            lambda v: v["x"].between(xmin, xmax) & v["y"].between(ymin, ymax),
        )
        edge_in = F.exists(edges(parts), lambda e: _segment_meets_box(e, xmin, ymin, xmax, ymax))
        return vertex_in | edge_in

    return F.coalesce(let(geom["parts"], body), F.lit(False))


def point_location(px: Column, py: Column, rings: Column) -> Column:
    """Where a point lies against rings under the even-odd rule: 1 interior, 0 boundary, -1 outside."""
    init = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge"))

    def step(acc: Column, e: Column) -> Column:
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        on_edge = (
            (cross == 0.0)
            & px.between(F.least(ax, bx), F.greatest(ax, bx))
            & py.between(F.least(ay, by), F.greatest(ay, by))
        )
        crosses = ((ay > py) != (by > py)) & (px < F.try_divide((bx - ax) * (py - ay), by - ay) + ax)
        return F.struct(
            (acc["inside"] != crosses).alias("inside"),
            (acc["edge"] | on_edge).alias("edge"),
        )

    res = F.aggregate(edges(rings), init, step)
    return F.when(res["edge"], F.lit(0)).when(res["inside"], F.lit(1)).otherwise(F.lit(-1))
