"""Planar segment geometry and great-circle distance as Spark column expressions.

Points are ``struct<x: double, y: double>`` with x the longitude, in degrees.
Segments are ``struct<x1, y1, x2, y2>``. Everything is division-free where an
exact answer matters (on-edge and ray-crossing tests), so points that lie
exactly on an edge are classified exactly in double arithmetic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.0


def point(x: Column, y: Column) -> Column:
    """A point from longitude and latitude, NULL when either is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_segment(e: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies on the closed segment ``e``."""
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """True when the segment crosses the ray from (px, py) towards +x.

    Half-open in y, so a vertex on the ray is counted once; the even-odd count
    of these crossings tells whether the point is inside a set of rings.
    """
    return ((e["y1"] > py) != (e["y2"] > py)) & ((_cross(e, px, py) > 0) == (e["y2"] > e["y1"]))


def covers_point(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd interior or boundary of the rings whose edges are given."""
    return (
        F.exists(edges, lambda e: on_segment(e, px, py))
        | (F.size(F.filter(edges, lambda e: crosses_ray(e, px, py))) % 2 == 1)
    )


def contains_point(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd interior, excluding every point on an edge."""
    return (
        ~F.exists(edges, lambda e: on_segment(e, px, py))
        & (F.size(F.filter(edges, lambda e: crosses_ray(e, px, py))) % 2 == 1)
    )


def closest_on_segment(e: Column, px: Column, py: Column) -> Column:
    """``struct<d2, x, y>``: the planar closest point of ``e`` and its squared distance."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2))).otherwise(F.lit(0.0))
    cx = e["x1"] + t * dx
    cy = e["y1"] + t * dy
    return F.struct(((px - cx) * (px - cx) + (py - cy) * (py - cy)).alias("d2"),
                    cx.alias("x"), cy.alias("y"))


def spans(edges: Column) -> Column:
    """Segments as ``array<struct<x, y, dx, dy, len2>>``: start, extent and squared length.

    What ``closest_places`` and ``nearest_span`` need of each segment for every point.
    """
    return F.transform(edges, lambda e: F.struct(
        e["x1"].alias("x"), e["y1"].alias("y"), (e["x2"] - e["x1"]).alias("dx"), (e["y2"] - e["y1"]).alias("dy"),
        ((e["x2"] - e["x1"]) * (e["x2"] - e["x1"]) + (e["y2"] - e["y1"]) * (e["y2"] - e["y1"])).alias("len2")))


def _closest_places(lines: Column, px: Column, py: Column) -> Column:
    """``array<struct<x, y>>``: the closest point of each of the ``spans``, as ``closest_on_segment``.

    Array functions run interpreted and evaluate a repeated expression for every
    reference, so each step hands its results to the next.
    """
    shares = F.transform(lines, lambda s: F.when(s["len2"] > 0, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), ((px - s["x"]) * s["dx"] + (py - s["y"]) * s["dy"]) / s["len2"]))).otherwise(F.lit(0.0)))
    return F.zip_with(lines, shares, lambda s, t: F.struct(
        (s["x"] + t * s["dx"]).alias("x"), (s["y"] + t * s["dy"]).alias("y")))


def _squared(c: Column, px: Column, py: Column) -> Column:
    return (px - c["x"]) * (px - c["x"]) + (py - c["y"]) * (py - c["y"])


def closest_point(edges: Column, px: Column, py: Column) -> Column:
    """Planar closest point over an array of segments (smallest d2, then x, then y)."""
    return closest_on_spans(spans(edges), px, py)


def closest_on_spans(lines: Column, px: Column, py: Column) -> Column:
    """``closest_point`` where many points meet the same segments, given as their ``spans``."""
    return F.array_min(F.transform(_closest_places(lines, px, py), lambda c: F.struct(
        _squared(c, px, py).alias("d2"), c["x"].alias("x"), c["y"].alias("y"))))


def squared_distances(lines: Column, px: Column, py: Column) -> Column:
    """``array<double>``: squared planar distance from the point to each of the ``spans``.

    A primitive array, so picking the nearest segment is a plain ``array_min``
    instead of an ordering of structs.
    """
    return F.transform(_closest_places(lines, px, py), lambda c: _squared(c, px, py))


def _meet(lines: pa.Array, px: np.ndarray, py: np.ndarray) -> tuple[np.ndarray, ...]:
    """For lists of ``spans`` and a point for each list: which lists have any, where those begin, and
    squared distance, x and y of each segment's closest point."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lines), 0))
    x, y, dx, dy, len2 = (np.asarray(v) for v in lines.flatten().flatten())
    px, py = np.repeat(px, sizes), np.repeat(py, sizes)
    with np.errstate(invalid="ignore", divide="ignore"):
        share = np.where(len2 > 0, np.fmin(1.0, np.maximum(0.0, ((px - x) * dx + (py - y) * dy) / len2)), 0.0)
        cx, cy = x + share * dx, y + share * dy
        d2 = (px - cx) * (px - cx) + (py - cy) * (py - cy)
    return sizes, (np.cumsum(sizes) - sizes)[sizes > 0], d2, cx, cy


def _least(values: np.ndarray, among: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each list's smallest value ``among`` those marked, and marks on the values that equal it."""
    values = np.where(among, values, np.inf)
    least = np.minimum.reduceat(values, begins) if len(begins) else values[:0]
    return least, among & ~(values > np.repeat(least, sizes[sizes > 0]))


def _doubles(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(float)


@F.arrow_udf(ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])))
def closest_places(borders: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
    """The planar closest point on each of an array of borders, all given as their ``spans``.

    Among equally close points it is the one with the smallest x, then y. Whole batches are
    computed at once: array functions would interpret every step for every segment.
    """
    counts = np.asarray(pc.fill_null(pc.list_value_length(borders), 0))
    sizes, begins, d2, x, y = _meet(borders.flatten(), np.repeat(_doubles(px), counts), np.repeat(_doubles(py), counts))
    _, near = _least(d2, np.ones(len(d2), bool), begins, sizes)
    found = np.zeros((2, len(sizes)))
    found[0, sizes > 0], near = _least(x, near, begins, sizes)
    found[1, sizes > 0], _ = _least(y, near, begins, sizes)
    places = pa.StructArray.from_arrays([pa.array(v) for v in found], ["x", "y"], mask=pa.array(sizes == 0))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), places,
                                    mask=borders.is_null())


@F.arrow_udf(IntegerType())
def nearest_span(lines: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
    """Which of the ``spans`` lies closest in the plane, counted from 1; the first one on ties."""
    sizes, begins, d2, _, _ = _meet(lines, _doubles(px), _doubles(py))
    _, near = _least(d2, np.ones(len(d2), bool), begins, sizes)
    place = np.arange(len(d2)) - np.repeat(begins, sizes[sizes > 0])
    found = np.zeros(len(sizes), np.int32)
    found[sizes > 0] = _least(place, near, begins, sizes)[0] + 1
    return pa.array(found, mask=(sizes == 0) | np.asarray(pc.or_(px.is_null(), py.is_null())))


def haversine(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The haversine of the angle between two lon/lat points, as ``haversine_km`` takes it."""
    p1 = F.radians(y1)
    p2 = F.radians(y2)
    dp = p2 - p1
    dl = F.radians(x2) - F.radians(x1)
    return F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)


def haversine_km(h: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle km of a haversine.

    The clamp to 1 never turns a NULL into a distance because it is applied only to
    non-NULL values.
    """
    h = F.when(h.isNotNull(), F.least(F.lit(1.0), h))
    return F.lit(2.0 * radius_m / 1000.0) * F.asin(F.sqrt(h))


def sphere_km(x1: Column, y1: Column, x2: Column, y2: Column,
              radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in km between two lon/lat points; NULL when any coordinate is NULL."""
    return haversine_km(haversine(x1, y1, x2, y2), radius_m)


def km_to_lat_degrees(km: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude span, in degrees, of ``km`` along a meridian."""
    return km * 1000.0 / radius_m * 180.0 / math.pi
