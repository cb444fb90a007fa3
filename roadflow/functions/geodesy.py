"""National grid (EPSG:27700) to and from WGS84 (EPSG:4326).

The published Ordnance Survey method: transverse Mercator on the Airy 1830
ellipsoid and a seven-parameter Helmert shift between the datums, height
taken as zero.  The maths runs in NumPy over whole Arrow batches: a task
converts every vertex of its batch in one vectorised call, which is far
cheaper per vertex than interpreted higher-order Spark expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roadflow.session import active_session, ship_package

# Airy 1830 ellipsoid (metres).
AIRY_A = 6377563.396
AIRY_B = 6356256.909
# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# National grid projection: scale on the central meridian, true origin 49N 2W,
# false easting and northing (metres).
F0 = 0.9996012717
PHI0 = math.radians(49.0)
LAM0 = math.radians(-2.0)
E0 = 400000.0
N0 = -100000.0
# Helmert shift from the grid datum to WGS84, position-vector convention:
# translation (m), scale (ppm), rotations (arc-seconds).
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_S_PPM = -20.4894
HELMERT_R_ARCSEC = (0.1502, 0.2470, 0.8421)

_AIRY_E2 = (AIRY_A**2 - AIRY_B**2) / AIRY_A**2
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
_WGS_B = WGS84_A * (1.0 - 1.0 / WGS84_INV_F)
_WGS_E2 = (WGS84_A**2 - _WGS_B**2) / WGS84_A**2
_S = HELMERT_S_PPM * 1e-6
_W = np.array([math.radians(r / 3600.0) for r in HELMERT_R_ARCSEC])
_T = np.array(HELMERT_T)
_ITERATIONS = 8


def _helmert_matrix() -> np.ndarray:
    wx, wy, wz = _W
    c = 1 + _S
    return np.array([[c, -wz, wy], [wz, c, -wx], [-wy, wx, c]])


_M = _helmert_matrix()
_M_INV = np.linalg.inv(_M)


def _meridional_arc(phi: np.ndarray) -> np.ndarray:
    n = _N
    d = phi - PHI0
    s = phi + PHI0
    return (AIRY_B * F0) * (
        (1 + n + 1.25 * n**2 + 1.25 * n**3) * d
        - (3 * n + 3 * n**2 + 21.0 / 8 * n**3) * np.sin(d) * np.cos(s)
        + (15.0 / 8 * n**2 + 15.0 / 8 * n**3) * np.sin(2 * d) * np.cos(2 * s)
        - (35.0 / 24 * n**3) * np.sin(3 * d) * np.cos(3 * s)
    )


def _radii(phi: np.ndarray):
    a_f0 = AIRY_A * F0
    sin2 = np.sin(phi) ** 2
    nu = a_f0 / np.sqrt(1 - _AIRY_E2 * sin2)
    rho = a_f0 * (1 - _AIRY_E2) / (1 - _AIRY_E2 * sin2) ** 1.5
    return nu, rho, nu / rho - 1


def grid_to_airy(e: np.ndarray, n: np.ndarray):
    """Inverse transverse Mercator: latitude and longitude (radians) on Airy 1830."""
    a_f0 = AIRY_A * F0
    phi = (n - N0) / a_f0 + PHI0
    for _ in range(_ITERATIONS):
        phi = phi + (n - N0 - _meridional_arc(phi)) / a_f0
    nu, rho, eta2 = _radii(phi)
    t = np.tan(phi)
    t2, t4 = t * t, t**4
    sec = 1.0 / np.cos(phi)
    vii = t / (2 * rho * nu)
    viii = t / (24 * rho * nu**3) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2)
    ix = t / (720 * rho * nu**5) * (61 + 90 * t2 + 45 * t4)
    x = sec / nu
    xi = sec / (6 * nu**3) * (nu / rho + 2 * t2)
    xii = sec / (120 * nu**5) * (5 + 28 * t2 + 24 * t4)
    xiia = sec / (5040 * nu**7) * (61 + 662 * t2 + 1320 * t4 + 720 * t4 * t2)
    de = e - E0
    lat = phi - vii * de**2 + viii * de**4 - ix * de**6
    lon = LAM0 + x * de - xi * de**3 + xii * de**5 - xiia * de**7
    return lat, lon


def airy_to_grid(phi: np.ndarray, lam: np.ndarray):
    """Forward transverse Mercator: easting and northing (metres)."""
    nu, rho, eta2 = _radii(phi)
    s, c, t = np.sin(phi), np.cos(phi), np.tan(phi)
    t2, t4 = t * t, t**4
    i = _meridional_arc(phi) + N0
    ii = nu / 2 * s * c
    iii = nu / 24 * s * c**3 * (5 - t2 + 9 * eta2)
    iiia = nu / 720 * s * c**5 * (61 - 58 * t2 + t4)
    iv = nu * c
    v = nu / 6 * c**3 * (nu / rho - t2)
    vi = nu / 120 * c**5 * (5 - 18 * t2 + t4 + 14 * eta2 - 58 * t2 * eta2)
    dl = lam - LAM0
    north = i + ii * dl**2 + iii * dl**4 + iiia * dl**6
    east = E0 + iv * dl + v * dl**3 + vi * dl**5
    return east, north


def _to_ecef(phi, lam, a, e2) -> np.ndarray:
    nu = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    return np.stack([nu * np.cos(phi) * np.cos(lam), nu * np.cos(phi) * np.sin(lam), (1 - e2) * nu * np.sin(phi)])


def _from_ecef(p: np.ndarray, a, e2):
    x, y, z = p
    rxy = np.hypot(x, y)
    phi = np.arctan2(z, rxy * (1 - e2))
    for _ in range(_ITERATIONS):
        nu = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
        phi = np.arctan2(z + e2 * nu * np.sin(phi), rxy)
    return phi, np.arctan2(y, x)


def grid_to_wgs84_arrays(e, n):
    """Longitude and latitude in degrees for arrays of national-grid metres."""
    e = np.asarray(e, dtype=float)
    n = np.asarray(n, dtype=float)
    phi, lam = grid_to_airy(e, n)
    p = _M @ _to_ecef(phi, lam, AIRY_A, _AIRY_E2) + _T[:, None]
    lat, lon = _from_ecef(p, WGS84_A, _WGS_E2)
    return np.degrees(lon), np.degrees(lat)


def wgs84_to_grid_arrays(lon, lat):
    """Easting and northing in metres for arrays of WGS84 degrees; inverse of the above."""
    lon = np.radians(np.asarray(lon, dtype=float))
    lat = np.radians(np.asarray(lat, dtype=float))
    p = _M_INV @ (_to_ecef(lat, lon, WGS84_A, _WGS_E2) - _T[:, None])
    phi, lam = _from_ecef(p, AIRY_A, _AIRY_E2)
    return airy_to_grid(phi, lam)


_XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
_XY_ARRAYS = T.StructType(
    [T.StructField("x", T.ArrayType(T.DoubleType())), T.StructField("y", T.ArrayType(T.DoubleType()))]
)


def _convert(to_srid: int):
    if to_srid == 4326:
        return grid_to_wgs84_arrays
    if to_srid == 27700:
        return wgs84_to_grid_arrays
    raise ValueError(f"unsupported coordinate system {to_srid}; only 4326 and 27700")


@pandas_udf(_XY)
def _points_to_wgs84(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    lon, lat = grid_to_wgs84_arrays(x.to_numpy(dtype=float), y.to_numpy(dtype=float))
    return pd.DataFrame({"x": lon, "y": lat})


@pandas_udf(_XY)
def _points_to_grid(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    e, n = wgs84_to_grid_arrays(x.to_numpy(dtype=float), y.to_numpy(dtype=float))
    return pd.DataFrame({"x": e, "y": n})


def _arrays_udf(to_srid: int):
    conv = _convert(to_srid)

    def run(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        sizes = np.array([0 if v is None else len(v) for v in xs], dtype=np.int64)
        flat_x = np.concatenate([np.asarray(v, dtype=float) for v in xs if v is not None] or [np.zeros(0)])
        flat_y = np.concatenate([np.asarray(v, dtype=float) for v in ys if v is not None] or [np.zeros(0)])
        cx, cy = conv(flat_x, flat_y)
        bounds = np.cumsum(sizes)[:-1]
        out_x = np.split(cx, bounds)
        out_y = np.split(cy, bounds)
        nulls = [v is None for v in xs]
        return pd.DataFrame(
            {
                "x": [None if z else a for a, z in zip(out_x, nulls)],
                "y": [None if z else b for b, z in zip(out_y, nulls)],
            }
        )

    return pandas_udf(run, _XY_ARRAYS)


_ARRAY_UDFS: dict[int, object] = {}


def format_coordinate(v: float) -> str:
    """Plain decimal with the fewest digits that read back to the same double; no exponent."""
    return np.format_float_positional(v, unique=True, trim="-")


def _wkt_text(kind: str, xs: np.ndarray, ys: np.ndarray, sizes) -> str:
    lists, start = [], 0
    for n in sizes:
        n = int(n)
        lists.append(", ".join(f"{format_coordinate(a)} {format_coordinate(b)}" for a, b in zip(xs[start : start + n], ys[start : start + n])))
        start += n
    if kind in ("POINT", "LINESTRING"):
        return f"{kind} ({lists[0]})"
    return f"{kind} (" + ", ".join(f"({s})" for s in lists) + ")"


def _wkt_udf(to_srid: int):
    conv = _convert(to_srid)

    def run(kinds: pd.Series, xs: pd.Series, ys: pd.Series, sizes: pd.Series) -> pd.Series:
        valid = [k is not None and x is not None for k, x in zip(kinds, xs)]
        counts = np.array([len(x) if ok else 0 for x, ok in zip(xs, valid)], dtype=np.int64)
        flat_x = np.concatenate([np.asarray(x, dtype=float) for x, ok in zip(xs, valid) if ok] or [np.zeros(0)])
        flat_y = np.concatenate([np.asarray(y, dtype=float) for y, ok in zip(ys, valid) if ok] or [np.zeros(0)])
        cx, cy = conv(flat_x, flat_y)
        out, start = [], 0
        for k, ok, n, sz in zip(kinds, valid, counts, sizes):
            if not ok:
                out.append(None)
                continue
            out.append(_wkt_text(k, cx[start : start + n], cy[start : start + n], sz))
            start += n
        return pd.Series(out, dtype=object)

    return pandas_udf(run, T.StringType())


_WKT_UDFS: dict[int, object] = {}


def reprojected_wkt(geom: Column, to_srid: int) -> Column:
    """WKT of a geometry with every vertex converted to ``to_srid``, in one vectorised call per batch.

    Expects a column reference; NULL geometry gives NULL.
    """
    ship_package(active_session())
    if to_srid not in _WKT_UDFS:
        _WKT_UDFS[to_srid] = _wkt_udf(to_srid)
    parts = geom["parts"]
    xs = F.flatten(F.transform(parts, lambda p: F.transform(p, lambda v: v["x"])))
    ys = F.flatten(F.transform(parts, lambda p: F.transform(p, lambda v: v["y"])))
    sizes = F.transform(parts, lambda p: F.size(p))
    return _WKT_UDFS[to_srid](geom["kind"], xs, ys, sizes)


def convert_points(x: Column, y: Column, to_srid: int) -> Column:
    """struct(x, y) of one point converted to ``to_srid`` (4326 or 27700)."""
    ship_package(active_session())
    _convert(to_srid)
    return (_points_to_wgs84 if to_srid == 4326 else _points_to_grid)(x.cast("double"), y.cast("double"))


def convert_coordinate_arrays(xs: Column, ys: Column, to_srid: int) -> Column:
    """struct(x array, y array) with every coordinate pair converted, one vectorised call per batch."""
    ship_package(active_session())
    if to_srid not in _ARRAY_UDFS:
        _ARRAY_UDFS[to_srid] = _arrays_udf(to_srid)
    return _ARRAY_UDFS[to_srid](xs, ys)
