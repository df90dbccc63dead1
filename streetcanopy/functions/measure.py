"""Planar measures of geometry structs as Column expressions.

All of these run in the JVM over the nested arrays with higher-order
functions: lengths and length-weighted centroids of lines, bounding boxes,
vertex counts and shoelace areas of polygon rings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero():
    return F.lit(0.0)


def _edges(part: Column, fn) -> Column:
    """Apply ``fn(a, b)`` to each consecutive vertex pair of a vertex array."""
    n = F.greatest(F.size(part) - 1, F.lit(0))
    return F.zip_with(F.slice(part, 1, n), F.slice(part, 2, n), fn)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, _zero(), lambda acc, v: acc + v)


def part_length(part: Column) -> Column:
    return _sum(_edges(part, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"])))


def line_length(geom: Column) -> Column:
    """Planar length of all line parts; null for a null geometry."""
    return F.when(geom.isNull(), F.lit(None).cast("double")).otherwise(
        _sum(F.transform(geom["lines"], part_length))
    )


def line_moments(geom: Column) -> Column:
    """``struct<w, sx, sy, n, vx, vy>``: total length, length-weighted midpoint sums,
    and the count and coordinate sums of the distinct vertices."""

    def part_moments(part: Column) -> Column:
        moments = _edges(
            part,
            lambda a, b: F.struct(
                F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("w"),
                ((a["x"] + b["x"]) / 2).alias("mx"),
                ((a["y"] + b["y"]) / 2).alias("my"),
            ),
        )
        return F.aggregate(
            moments,
            F.struct(_zero().alias("w"), _zero().alias("sx"), _zero().alias("sy")),
            lambda acc, e: F.struct(
                (acc["w"] + e["w"]).alias("w"),
                (acc["sx"] + e["w"] * e["mx"]).alias("sx"),
                (acc["sy"] + e["w"] * e["my"]).alias("sy"),
            ),
        )

    total = F.aggregate(
        F.transform(geom["lines"], part_moments),
        F.struct(_zero().alias("w"), _zero().alias("sx"), _zero().alias("sy")),
        lambda acc, e: F.struct(
            (acc["w"] + e["w"]).alias("w"),
            (acc["sx"] + e["sx"]).alias("sx"),
            (acc["sy"] + e["sy"]).alias("sy"),
        ),
    )
    verts = F.array_distinct(F.flatten(geom["lines"]))
    vsum = F.aggregate(
        verts,
        F.struct(F.lit(0).alias("n"), _zero().alias("vx"), _zero().alias("vy")),
        lambda acc, p: F.struct((acc["n"] + 1).alias("n"), (acc["vx"] + p["x"]).alias("vx"),
                                (acc["vy"] + p["y"]).alias("vy")),
    )
    return F.when(geom.isNull(), F.lit(None)).otherwise(
        F.struct(total["w"].alias("w"), total["sx"].alias("sx"), total["sy"].alias("sy"),
                 vsum["n"].alias("n"), vsum["vx"].alias("vx"), vsum["vy"].alias("vy"))
    )


def centroid_from_moments(m: Column) -> Column:
    """Length-weighted centroid from :func:`line_moments`; the distinct-vertex mean
    when the length is zero; null for null geometry or no vertices."""
    return (
        F.when(m.isNull() | (m["n"] == 0), F.lit(None))
        .when(m["w"] > 0, F.struct((m["sx"] / m["w"]).alias("x"), (m["sy"] / m["w"]).alias("y")))
        .otherwise(F.struct((m["vx"] / m["n"]).alias("x"), (m["vy"] / m["n"]).alias("y")))
    )


def all_vertices(geom: Column) -> Column:
    """Every stored vertex of any kind, as one flat array."""
    return F.concat(geom["points"], F.flatten(geom["lines"]), F.flatten(F.flatten(geom["polygons"])))


def bounds(geom: Column) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` over all vertices; null when there are none."""
    v = all_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    box = F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )
    return F.when(geom.isNull() | (F.size(v) == 0), F.lit(None)).otherwise(box)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring (positive when counter-clockwise).

    Coordinates are taken relative to the ring's first vertex, so large
    northings do not cost precision.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    cross = _edges(ring, lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))
    return F.when(F.size(ring) < 3, _zero()).otherwise(_sum(cross) / 2)


def polygon_area_as_stored(geom: Column) -> Column:
    """Sum over parts of |first ring| minus the later rings' |areas|.

    Invalid shapes are measured as they stand; orientation is ignored.
    """

    def part_area(part: Column) -> Column:
        rings = F.transform(part, lambda r: F.abs(ring_signed_area(r)))
        return F.when(F.size(rings) == 0, _zero()).otherwise(
            rings[0] - _sum(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))))
        )

    return F.when(geom.isNull(), F.lit(None).cast("double")).otherwise(_sum(F.transform(geom["polygons"], part_area)))


def n_vertices(geom: Column) -> Column:
    return F.size(all_vertices(geom))


def polygon_counts(geom: Column) -> Column:
    """``struct<n_parts, n_rings, n_vertices>`` of the polygon arrays."""
    polys = geom["polygons"]
    return F.struct(
        F.size(polys).alias("n_parts"),
        F.aggregate(polys, F.lit(0), lambda acc, part: acc + F.size(part)).alias("n_rings"),
        F.aggregate(polys, F.lit(0), lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, r: a2 + F.size(r))).alias("n_vertices"),
    )
