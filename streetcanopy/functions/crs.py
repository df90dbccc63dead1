"""Coordinate reference systems and reprojection as Column math.

Supported systems (parsed from PROJ strings in a ``spatial_refs`` catalogue):

* geographic longitude/latitude (EPSG:4326, 4258);
* transverse Mercator grids (``+proj=tmerc`` and ``+proj=utm``), e.g. 3067,
  3879 and 32635, computed with the Krüger series to sixth order in the third
  flattening (Karney, Journal of Geodesy 85, 2011), accurate to well under a
  millimetre inside the grids' zones;
* spherical (web) Mercator, EPSG:3857.

WGS 84 and ETRS89 are treated as one datum.  Conversions to or from any other
datum (such as KKJ, EPSG:2393, on the International ellipsoid without a
datum shift) are refused.

Each conversion is a list of *stages*; each stage maps a vertex struct to a
new struct with named fields.  Applying stages one ``transform`` at a time
keeps every intermediate value a field reference, so the generated
expressions stay small and nothing runs in Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Stage = Callable[[Column], Column]

ELLIPSOIDS = {
    # name: (semi-major axis a in metres, inverse flattening)
    "GRS80": (6378137.0, 298.257222101),
    "WGS84": (6378137.0, 298.257223563),
    "intl": (6378388.0, 297.0),
}


class CrsError(ValueError):
    """A conversion that the library cannot or will not perform."""


@dataclass(frozen=True)
class Crs:
    srid: int
    kind: str  # "geographic", "tmerc" or "webmerc"
    datum: str | None  # "ETRS89" for WGS 84/ETRS89 realisations, None when unknown
    a: float
    f: float
    lon0: float = 0.0
    k0: float = 1.0
    x0: float = 0.0
    y0: float = 0.0
    unit: str = "metre"

    @property
    def metric(self) -> bool:
        return self.unit == "metre"


def parse_proj4(srid: int, text: str, unit: str | None = None) -> Crs:
    """Read the parameters this library needs from a PROJ definition."""
    params: dict[str, str] = {}
    for token in text.split():
        m = re.match(r"\+([A-Za-z_0-9]+)(?:=(.*))?$", token)
        if m:
            params[m.group(1)] = m.group(2) if m.group(2) is not None else ""
    proj = params.get("proj")
    ellps = params.get("ellps")
    datum_name = params.get("datum")
    if "a" in params and "b" in params:
        a = float(params["a"])
        b = float(params["b"])
        f = (a - b) / a
    else:
        name = ellps or ("WGS84" if datum_name == "WGS84" else None)
        if name not in ELLIPSOIDS:
            raise CrsError(f"EPSG:{srid}: unknown ellipsoid in {text!r}")
        a, inv_f = ELLIPSOIDS[name]
        f = 1.0 / inv_f
    towgs = params.get("towgs84")
    zero_shift = towgs is not None and all(float(v) == 0.0 for v in towgs.split(","))
    if datum_name == "WGS84" or (ellps in ("GRS80", "WGS84") and (zero_shift or towgs is None)):
        datum = "ETRS89"
    else:
        datum = None
    unit_name = unit or ("degree" if proj in ("longlat", "latlong") else "metre")
    if proj in ("longlat", "latlong"):
        return Crs(srid, "geographic", datum, a, f, unit=unit_name)
    if proj == "utm":
        zone = int(params["zone"])
        south = "south" in params
        return Crs(srid, "tmerc", datum, a, f, lon0=6.0 * zone - 183.0, k0=0.9996, x0=500000.0,
                   y0=10000000.0 if south else 0.0, unit=unit_name)
    if proj == "tmerc":
        return Crs(srid, "tmerc", datum, a, f, lon0=float(params.get("lon_0", 0.0)),
                   k0=float(params.get("k_0", params.get("k", 1.0))), x0=float(params.get("x_0", 0.0)),
                   y0=float(params.get("y_0", 0.0)), unit=unit_name)
    if proj == "merc" and f == 0.0:
        return Crs(srid, "webmerc", "ETRS89" if "nadgrids" in params else datum, a, 0.0,
                   lon0=float(params.get("lon_0", 0.0)), x0=float(params.get("x_0", 0.0)),
                   y0=float(params.get("y_0", 0.0)), unit=unit_name)
    raise CrsError(f"EPSG:{srid}: projection {proj!r} is not supported")


def load_catalogue(refs: DataFrame) -> dict[int, Crs]:
    """Parse a ``spatial_refs`` table into CRS objects.

    The catalogue has one row per coordinate system that exists, however large
    the layers are.  Rows whose definition
    cannot be parsed are left out, so converting from them raises later.
    """
    rows = refs.select("srid", "proj4text", "unit").collect()
    out: dict[int, Crs] = {}
    for r in rows:
        if r["srid"] is None or r["proj4text"] is None:
            continue
        try:
            out[int(r["srid"])] = parse_proj4(int(r["srid"]), r["proj4text"], r["unit"])
        except CrsError:
            continue
    return out


def layer_srids(df: DataFrame, column: str = "srid") -> list[int]:
    """Distinct EPSG codes found in a layer (at most as many as there are coordinate systems)."""
    rows = df.select(column).distinct().collect()
    return sorted(int(r[0]) for r in rows if r[0] is not None)


# ---------------------------------------------------------------------------
# Series coefficients
# ---------------------------------------------------------------------------

def _series(f: float):
    n = f / (2.0 - f)
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    big_a = 1.0 / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    e = math.sqrt(f * (2.0 - f))
    return big_a, alpha, beta, e


# ---------------------------------------------------------------------------
# Column stages.  Every stage takes and returns a struct column.
# ---------------------------------------------------------------------------

def _geo_in(p: Column) -> Column:
    return F.struct(F.radians(p["x"]).alias("lam"), F.radians(p["y"]).alias("phi"))


def _geo_out(p: Column) -> Column:
    return F.struct(F.degrees(p["lam"]).alias("x"), F.degrees(p["phi"]).alias("y"))


def _tm_forward_stages(c: Crs) -> list[Stage]:
    big_a, alpha, _, e = _series(c.f)
    scale = c.k0 * c.a * big_a
    lon0 = math.radians(c.lon0)

    def s1(p: Column) -> Column:
        return F.struct(
            (p["lam"] - F.lit(lon0)).alias("l"),
            F.tan(p["phi"]).alias("tau"),
            F.sinh(F.lit(e) * F.atanh(F.lit(e) * F.sin(p["phi"]))).alias("sig"),
        )

    def s2(p: Column) -> Column:
        taup = p["tau"] * F.sqrt(1 + p["sig"] * p["sig"]) - p["sig"] * F.sqrt(1 + p["tau"] * p["tau"])
        return F.struct(p["l"].alias("l"), taup.alias("taup"))

    def s3(p: Column) -> Column:
        cl = F.cos(p["l"])
        return F.struct(
            F.atan2(p["taup"], cl).alias("xip"),
            F.asinh(F.sin(p["l"]) / F.sqrt(p["taup"] * p["taup"] + cl * cl)).alias("etap"),
        )

    def s4(p: Column) -> Column:
        xi = p["xip"]
        eta = p["etap"]
        for j, aj in enumerate(alpha, start=1):
            xi = xi + F.lit(aj) * F.sin(2 * j * p["xip"]) * F.cosh(2 * j * p["etap"])
            eta = eta + F.lit(aj) * F.cos(2 * j * p["xip"]) * F.sinh(2 * j * p["etap"])
        return F.struct((F.lit(c.x0) + F.lit(scale) * eta).alias("x"), (F.lit(c.y0) + F.lit(scale) * xi).alias("y"))

    return [s1, s2, s3, s4]


def _tm_inverse_stages(c: Crs, iterations: int = 3) -> list[Stage]:
    big_a, _, beta, e = _series(c.f)
    scale = c.k0 * c.a * big_a
    lon0 = math.radians(c.lon0)
    e2 = e * e

    def s1(p: Column) -> Column:
        return F.struct(((p["y"] - F.lit(c.y0)) / F.lit(scale)).alias("xi"),
                        ((p["x"] - F.lit(c.x0)) / F.lit(scale)).alias("eta"))

    def s2(p: Column) -> Column:
        xip = p["xi"]
        etap = p["eta"]
        for j, bj in enumerate(beta, start=1):
            xip = xip - F.lit(bj) * F.sin(2 * j * p["xi"]) * F.cosh(2 * j * p["eta"])
            etap = etap - F.lit(bj) * F.cos(2 * j * p["xi"]) * F.sinh(2 * j * p["eta"])
        return F.struct(xip.alias("xip"), etap.alias("etap"))

    def s3(p: Column) -> Column:
        she = F.sinh(p["etap"])
        cx = F.cos(p["xip"])
        taup = F.sin(p["xip"]) / F.sqrt(she * she + cx * cx)
        return F.struct((F.lit(lon0) + F.atan2(she, cx)).alias("lam"), taup.alias("taup"), taup.alias("tau"))

    def newton_a(p: Column) -> Column:
        tau = p["tau"]
        sig = F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / F.sqrt(1 + tau * tau)))
        return F.struct(p["lam"].alias("lam"), p["taup"].alias("taup"), tau.alias("tau"), sig.alias("sig"))

    def newton_b(p: Column) -> Column:
        tau, sig, taup = p["tau"], p["sig"], p["taup"]
        taui = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
        step = ((taup - taui) / F.sqrt(1 + taui * taui)) * (1 + F.lit(1 - e2) * tau * tau) / (
            F.lit(1 - e2) * F.sqrt(1 + tau * tau)
        )
        return F.struct(p["lam"].alias("lam"), taup.alias("taup"), (tau + step).alias("tau"))

    def last(p: Column) -> Column:
        return F.struct(p["lam"].alias("lam"), F.atan(p["tau"]).alias("phi"))

    return [s1, s2, s3] + [newton_a, newton_b] * iterations + [last]


def _webmerc_forward_stages(c: Crs) -> list[Stage]:
    def s(p: Column) -> Column:
        return F.struct(
            (F.lit(c.x0) + F.lit(c.a) * (p["lam"] - F.lit(math.radians(c.lon0)))).alias("x"),
            (F.lit(c.y0) + F.lit(c.a) * F.asinh(F.tan(p["phi"]))).alias("y"),
        )

    return [s]


def _webmerc_inverse_stages(c: Crs) -> list[Stage]:
    def s(p: Column) -> Column:
        return F.struct(
            (F.lit(math.radians(c.lon0)) + (p["x"] - F.lit(c.x0)) / F.lit(c.a)).alias("lam"),
            F.atan(F.sinh((p["y"] - F.lit(c.y0)) / F.lit(c.a))).alias("phi"),
        )

    return [s]


def conversion_stages(src: Crs, dst: Crs) -> list[Stage]:
    """Stages that turn a vertex in ``src`` into one in ``dst``; empty when they are the same."""
    if src.srid == dst.srid:
        return []
    if src.datum is None or dst.datum is None or src.datum != dst.datum:
        raise CrsError(f"no datum conversion from EPSG:{src.srid} to EPSG:{dst.srid}")
    stages: list[Stage] = []
    if src.kind == "geographic":
        stages.append(_geo_in)
    elif src.kind == "tmerc":
        stages += _tm_inverse_stages(src)
    else:
        stages += _webmerc_inverse_stages(src)
    if dst.kind == "geographic":
        stages.append(_geo_out)
    elif dst.kind == "tmerc":
        stages += _tm_forward_stages(dst)
    else:
        stages += _webmerc_forward_stages(dst)
    return stages


def apply_to_vertices(arr: Column, stages: list[Stage], depth: int) -> Column:
    """Apply stages to every vertex of an array nested ``depth`` levels (1 = array<xy>)."""
    if not stages:
        return arr
    if depth == 1:
        out = arr
        for st in stages:
            out = F.transform(out, st)
        return out
    return F.transform(arr, lambda inner: apply_to_vertices(inner, stages, depth - 1))


def reproject_geom(geom: Column, stages: list[Stage]) -> Column:
    """Convert every vertex of a geometry column; a null geometry stays null."""
    if not stages:
        return geom
    return F.when(geom.isNull(), F.lit(None)).otherwise(
        F.struct(
            geom["kind"].alias("kind"),
            apply_to_vertices(geom["points"], stages, 1).alias("points"),
            apply_to_vertices(geom["lines"], stages, 2).alias("lines"),
            apply_to_vertices(geom["polygons"], stages, 3).alias("polygons"),
        )
    )


def reproject(df: DataFrame, catalogue: dict[int, Crs], target_srid: int, geom: str = "geom",
              srid_col: str = "srid", source_srids: list[int] | None = None) -> DataFrame:
    """Convert a layer's geometry to ``target_srid`` and record the new code.

    Rows already in the target system pass untouched.  The source codes are
    read from the layer (a bounded distinct) unless the caller gives them.
    """
    if target_srid not in catalogue:
        raise CrsError(f"EPSG:{target_srid} is not in the catalogue")
    dst = catalogue[target_srid]
    srids = source_srids if source_srids is not None else layer_srids(df, srid_col)
    expr: Column | None = None
    for s in srids:
        if s == target_srid:
            continue
        if s not in catalogue:
            raise CrsError(f"EPSG:{s} is not in the catalogue")
        converted = reproject_geom(F.col(geom), conversion_stages(catalogue[s], dst))
        expr = (F.when(F.col(srid_col) == s, converted) if expr is None
                else expr.when(F.col(srid_col) == s, converted))
    out = df
    if expr is not None:
        out = out.withColumn(geom, expr.otherwise(F.col(geom)))
    out = out.withColumn(srid_col, F.lit(target_srid).cast("int"))
    return out.withMetadata(geom, {**df.schema[geom].metadata, "srid": int(target_srid)})


# ---------------------------------------------------------------------------
# NumPy reference versions of the same formulas (tests, Python-side helpers).
# ---------------------------------------------------------------------------

def tm_forward_np(c: Crs, lon_deg, lat_deg):
    big_a, alpha, _, e = _series(c.f)
    lam = np.radians(np.asarray(lon_deg, dtype=float)) - math.radians(c.lon0)
    phi = np.radians(np.asarray(lat_deg, dtype=float))
    tau = np.tan(phi)
    sig = np.sinh(e * np.arctanh(e * np.sin(phi)))
    taup = tau * np.sqrt(1 + sig**2) - sig * np.sqrt(1 + tau**2)
    xip = np.arctan2(taup, np.cos(lam))
    etap = np.arcsinh(np.sin(lam) / np.sqrt(taup**2 + np.cos(lam) ** 2))
    xi, eta = xip.copy(), etap.copy()
    for j, aj in enumerate(alpha, start=1):
        xi += aj * np.sin(2 * j * xip) * np.cosh(2 * j * etap)
        eta += aj * np.cos(2 * j * xip) * np.sinh(2 * j * etap)
    scale = c.k0 * c.a * big_a
    return c.x0 + scale * eta, c.y0 + scale * xi


def tm_inverse_np(c: Crs, x, y, iterations: int = 3):
    big_a, _, beta, e = _series(c.f)
    scale = c.k0 * c.a * big_a
    xi = (np.asarray(y, dtype=float) - c.y0) / scale
    eta = (np.asarray(x, dtype=float) - c.x0) / scale
    xip, etap = xi.copy(), eta.copy()
    for j, bj in enumerate(beta, start=1):
        xip -= bj * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        etap -= bj * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
    she, cx = np.sinh(etap), np.cos(xip)
    lam = math.radians(c.lon0) + np.arctan2(she, cx)
    taup = np.sin(xip) / np.sqrt(she**2 + cx**2)
    tau = taup.copy()
    e2 = e * e
    for _ in range(iterations):
        sig = np.sinh(e * np.arctanh(e * tau / np.sqrt(1 + tau**2)))
        taui = tau * np.sqrt(1 + sig**2) - sig * np.sqrt(1 + tau**2)
        tau = tau + (taup - taui) / np.sqrt(1 + taui**2) * (1 + (1 - e2) * tau**2) / ((1 - e2) * np.sqrt(1 + tau**2))
    return np.degrees(lam), np.degrees(np.arctan(tau))


# ---------------------------------------------------------------------------
# Vectorised conversion of whole Arrow batches (lines and polygons)
# ---------------------------------------------------------------------------

def convert_np(src: Crs, dst: Crs, x, y):
    """Convert coordinate arrays from ``src`` to ``dst`` with NumPy (same formulas as the stages)."""
    if src.srid == dst.srid:
        return x, y
    if src.datum is None or dst.datum is None or src.datum != dst.datum:
        raise CrsError(f"no datum conversion from EPSG:{src.srid} to EPSG:{dst.srid}")
    if src.kind == "geographic":
        lon, lat = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    elif src.kind == "tmerc":
        lon, lat = tm_inverse_np(src, x, y)
    else:
        lon = src.lon0 + np.degrees((np.asarray(x, dtype=float) - src.x0) / src.a)
        lat = np.degrees(np.arctan(np.sinh((np.asarray(y, dtype=float) - src.y0) / src.a)))
    if dst.kind == "geographic":
        return lon, lat
    if dst.kind == "tmerc":
        return tm_forward_np(dst, lon, lat)
    return (dst.x0 + dst.a * np.radians(lon - dst.lon0),
            dst.y0 + dst.a * np.arcsinh(np.tan(np.radians(lat))))


def _vertex_rows(levels: list[np.ndarray], n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Vertex index range [start, end) of each row through nested list offsets."""
    start = np.arange(n_rows)
    end = start + 1
    for off in levels:
        start, end = off[start], off[end]
    return start, end


def _convert_nested(arr, depth: int, row_srid: np.ndarray, catalogue: dict[int, Crs], dst: Crs):
    import pyarrow as pa

    levels, lists = [], []
    cur = arr
    for _ in range(depth):
        lists.append(cur)
        # an empty list array may arrive with an unfilled offsets buffer
        levels.append(cur.offsets.to_numpy().astype(np.int64) if len(cur) else np.zeros(1, dtype=np.int64))
        cur = cur.values
    xs, ys = cur.flatten()
    x = xs.to_numpy(zero_copy_only=False).astype(float)
    y = ys.to_numpy(zero_copy_only=False).astype(float)
    start, end = _vertex_rows(levels, len(arr))
    counts = end - start
    owner_srid = np.full(len(x), -1, dtype=np.int64)
    if len(x):
        idx = np.repeat(start, counts) + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        owner_srid[idx] = np.repeat(row_srid, counts)
    nx, ny = x.copy(), y.copy()
    for s in np.unique(owner_srid):
        if s < 0 or s == dst.srid:
            continue
        if int(s) not in catalogue:
            raise CrsError(f"EPSG:{int(s)} is not in the catalogue")
        m = owner_srid == s
        nx[m], ny[m] = convert_np(catalogue[int(s)], dst, x[m], y[m])
    out = pa.StructArray.from_arrays([pa.array(nx), pa.array(ny)], names=["x", "y"], mask=cur.is_null())
    for lst, off in zip(reversed(lists), reversed(levels)):
        out = pa.ListArray.from_arrays(pa.array(off.astype(np.int32)), out, mask=lst.is_null())
    return out


def require_conversions(df: DataFrame, catalogue: dict[int, Crs], target_srid: int, srid_col: str = "srid") -> None:
    """Raise an error if any of a layer's codes cannot be converted to ``target_srid``.

    This reads the layer's codes, so give it the stored layer and not one with work done on it.
    """
    for s in layer_srids(df, srid_col):
        if s != target_srid:
            if s not in catalogue:
                raise CrsError(f"EPSG:{s} is not in the catalogue")
            conversion_stages(catalogue[s], catalogue[target_srid])


def reproject_batches(df: DataFrame, catalogue: dict[int, Crs], target_srid: int, geom: str = "geom",
                      srid_col: str = "srid", check: bool = True) -> DataFrame:
    """Convert every vertex of a layer's geometry to ``target_srid`` in Arrow batches.

    Equivalent to :func:`reproject` but vectorised over all vertices of a
    batch at once, which suits lines and polygons (nested arrays, where
    Spark's array lambdas are interpreted one element at a time).  With
    ``check`` the layer's codes are verified before any task runs; streams
    skip it (they cannot be scanned ahead) and fail in the task instead.
    """
    import pyarrow as pa

    from streetcanopy.session import ship_package

    if target_srid not in catalogue:
        raise CrsError(f"EPSG:{target_srid} is not in the catalogue")
    dst = catalogue[target_srid]
    if check:
        require_conversions(df, catalogue, target_srid, srid_col)
    cols = df.columns
    schema = df.schema

    def run(batches):
        for batch in batches:
            g = batch.column(geom)
            sr = batch.column(srid_col).to_numpy(zero_copy_only=False)
            sr = np.where(np.isnan(sr.astype(float)), -1, sr).astype(np.int64) if sr.dtype.kind == "f" else sr.astype(np.int64)
            kind, pts, lines, polys = g.flatten()
            new = pa.StructArray.from_arrays(
                [kind, _convert_nested(pts, 1, sr, catalogue, dst), _convert_nested(lines, 2, sr, catalogue, dst),
                 _convert_nested(polys, 3, sr, catalogue, dst)],
                fields=list(g.type), mask=g.is_null())
            arrays = [new if c == geom else (pa.array(np.where(sr >= 0, target_srid, 0).astype(np.int32),
                                                      mask=batch.column(c).is_null().to_numpy(zero_copy_only=False))
                                             if c == srid_col else batch.column(c)) for c in cols]
            yield pa.RecordBatch.from_arrays(arrays, names=cols)

    ship_package(df.sparkSession)
    out = df.mapInArrow(run, schema)
    return out.withMetadata(geom, {**df.schema[geom].metadata, "srid": int(target_srid)})
