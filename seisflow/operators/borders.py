"""Shared borders between polygon records and nearest-border matching.

Two records touch when their boundaries meet and their even-odd interiors do
not overlap. Edges are paired through a coarse grid (an equi-join on cell, each
pair kept only in the cell holding the corner of their box overlap, so no
de-duplication is needed); each edge pair yields a common collinear piece, a
contact point or a proper crossing. Interior overlap is then detected by
testing probe points (vertices, points between contacts along an edge, and
points just either side of each common piece) for strict containment in both
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from seisflow.functions import geo
from seisflow.operators import polygons
from seisflow.operators.relational import bounded_broadcast, with_computed

# Grid cell size for pairing edges, in degrees.
EDGE_GRID_DEGREES = 10.0
# Offset of the side probes from a common piece, in degrees.
SIDE_PROBE_DEGREES = 1e-6


def _edges(outlines: DataFrame) -> DataFrame:
    e = polygons.boundary_edges(outlines)
    return e.select("rec_id", "plate_name", "x1", "y1", "x2", "y2")


def _gridded(e: DataFrame, g: float) -> DataFrame:
    cx = F.sequence(F.floor(F.least("x1", "x2") / g), F.floor(F.greatest("x1", "x2") / g))
    cy = F.sequence(F.floor(F.least("y1", "y2") / g), F.floor(F.greatest("y1", "y2") / g))
    return e.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))


def _edge_pairs(outlines: DataFrame, g: float) -> DataFrame:
    """Edge pairs of records A, B (A's name < B's name) whose boxes meet."""
    e = _gridded(_edges(outlines), g)
    a = e.select(*[F.col(c).alias("a_" + c) for c in e.columns])
    b = e.select(*[F.col(c).alias("b_" + c) for c in e.columns])
    j = a.join(b, (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy")) &
               (F.col("a_plate_name") < F.col("b_plate_name")))
    ox = F.greatest(F.least("a_x1", "a_x2"), F.least("b_x1", "b_x2"))
    oy = F.greatest(F.least("a_y1", "a_y2"), F.least("b_y1", "b_y2"))
    overlap = (ox <= F.least(F.greatest("a_x1", "a_x2"), F.greatest("b_x1", "b_x2"))) & \
              (oy <= F.least(F.greatest("a_y1", "a_y2"), F.greatest("b_y1", "b_y2")))
    home = (F.floor(ox / g) == F.col("a_cx")) & (F.floor(oy / g) == F.col("a_cy"))
    return j.filter(overlap & home).drop("a_cx", "a_cy", "b_cx", "b_cy")


def _pair_contacts(p: DataFrame) -> DataFrame:
    """Per edge pair: common piece (collinear overlap), contact point, crossing."""
    ax1, ay1, ax2, ay2 = (F.col(c) for c in ("a_x1", "a_y1", "a_x2", "a_y2"))
    bx1, by1, bx2, by2 = (F.col(c) for c in ("b_x1", "b_y1", "b_x2", "b_y2"))
    dax, day = ax2 - ax1, ay2 - ay1
    dbx, dby = bx2 - bx1, by2 - by1

    def cross(ox: Column, oy: Column, dx: Column, dy: Column, px: Column, py: Column) -> Column:
        return dx * (py - oy) - dy * (px - ox)

    c1 = cross(ax1, ay1, dax, day, bx1, by1)
    c2 = cross(ax1, ay1, dax, day, bx2, by2)
    c3 = cross(bx1, by1, dbx, dby, ax1, ay1)
    c4 = cross(bx1, by1, dbx, dby, ax2, ay2)
    collinear = (c1 == 0) & (c2 == 0)
    len2 = dax * dax + day * day
    t1 = ((bx1 - ax1) * dax + (by1 - ay1) * day) / len2
    t2 = ((bx2 - ax1) * dax + (by2 - ay1) * day) / len2
    lo = F.greatest(F.lit(0.0), F.least(t1, t2))
    hi = F.least(F.lit(1.0), F.greatest(t1, t2))

    # Overlap end points are end points of one of the two edges, taken exactly.
    def at(t: Column) -> Column:
        return (F.when(t == 0, F.struct(ax1.alias("x"), ay1.alias("y")))
                .when(t == 1, F.struct(ax2.alias("x"), ay2.alias("y")))
                .when(t == t1, F.struct(bx1.alias("x"), by1.alias("y")))
                .otherwise(F.struct(bx2.alias("x"), by2.alias("y"))))

    proper = ((c1 > 0) & (c2 < 0) | (c1 < 0) & (c2 > 0)) & \
             ((c3 > 0) & (c4 < 0) | (c3 < 0) & (c4 > 0))
    # Touch without crossing: an end point of one edge on the other edge.
    a_edge = F.struct(ax1.alias("x1"), ay1.alias("y1"), ax2.alias("x2"), ay2.alias("y2"))
    b_edge = F.struct(bx1.alias("x1"), by1.alias("y1"), bx2.alias("x2"), by2.alias("y2"))
    touch = (
        F.when(geo.on_segment(b_edge, ax1, ay1), F.struct(ax1.alias("x"), ay1.alias("y")))
        .when(geo.on_segment(b_edge, ax2, ay2), F.struct(ax2.alias("x"), ay2.alias("y")))
        .when(geo.on_segment(a_edge, bx1, by1), F.struct(bx1.alias("x"), by1.alias("y")))
        .when(geo.on_segment(a_edge, bx2, by2), F.struct(bx2.alias("x"), by2.alias("y"))))
    piece = F.when(collinear & (len2 > 0) & (hi > lo), F.struct(at(lo).alias("p"), at(hi).alias("q")))
    point = F.when(~(collinear & (hi > lo)) & ~proper, touch)
    return p.select(
        F.col("a_rec_id").alias("rec_a"), F.col("b_rec_id").alias("rec_b"),
        F.col("a_plate_name").alias("plate"), F.col("b_plate_name").alias("neighbor_plate"),
        piece.alias("piece"), point.alias("point"), proper.alias("proper"),
        a_edge.alias("edge_a"), b_edge.alias("edge_b"))


def _ordered(p: Column, q: Column) -> Column:
    """Segment with (x1, y1) the smaller end point by x, then y."""
    first = F.when((p["x"] < q["x"]) | ((p["x"] == q["x"]) & (p["y"] <= q["y"])), p).otherwise(q)
    second = F.when((p["x"] < q["x"]) | ((p["x"] == q["x"]) & (p["y"] <= q["y"])), q).otherwise(p)
    return F.struct(first["x"].alias("x1"), first["y"].alias("y1"),
                    second["x"].alias("x2"), second["y"].alias("y2"))


def _between_contacts(contacts: DataFrame, edge: str, need_a: bool) -> DataFrame:
    """The middle of each stretch of an edge between contacts with the other record.

    A stretch on no common piece lies wholly inside or wholly outside the other
    record, also where all vertices lie on its boundary."""
    x1, y1 = F.col("edge.x1"), F.col("edge.y1")
    dx, dy = F.col("edge.x2") - x1, F.col("edge.y2") - y1

    def along(p: Column) -> Column:
        return ((p["x"] - x1) * dx + (p["y"] - y1) * dy) / (dx * dx + dy * dy)

    met = (contacts.filter("piece is not null or point is not null")
           .groupBy("rec_a", "rec_b", F.col(edge).alias("edge"))
           .agg(F.collect_list("point").alias("points"), F.collect_list("piece").alias("pieces"))
           .filter((dx != 0) | (dy != 0)))
    common = F.transform("pieces", lambda s: F.struct(
        F.least(along(s["p"]), along(s["q"])).alias("lo"), F.greatest(along(s["p"]), along(s["q"])).alias("hi")))
    stops = met.withColumn("common", common).withColumn("stops", F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0.0), F.lit(1.0)), F.transform("points", along),
        F.transform("common", lambda c: c["lo"]), F.transform("common", lambda c: c["hi"])))))
    middles = F.zip_with(F.slice("stops", F.lit(1), F.size("stops") - 1), F.slice("stops", F.lit(2), F.size("stops")),
                         lambda t, u: (t + u) / 2)
    free = F.filter(middles, lambda t: ~F.exists("common", lambda c: (c["lo"] <= t) & (t <= c["hi"])))
    return stops.withColumn("t", F.explode(free)).select(
        "rec_a", "rec_b", (x1 + F.col("t") * dx).alias("x"), (y1 + F.col("t") * dy).alias("y"),
        F.lit(need_a).alias("need_a"))


def _probes(outlines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Probe points whose strict containment in both records of a pair shows
    overlapping interiors: each record's vertices (tested against the other
    record, exact since vertices are stored values), points between contacts
    (likewise) and points just either side of common pieces (tested against both)."""
    e = polygons.boundary_edges(outlines)
    own = e.select("rec_id", F.col("x1").alias("x"), F.col("y1").alias("y")).distinct()
    pairs = contacts.select("rec_a", "rec_b").distinct()
    vert = (own.join(pairs.withColumnRenamed("rec_a", "rec_id"), "rec_id")
            .select(F.col("rec_id").alias("rec_a"), "rec_b", "x", "y")
            .withColumn("need_a", F.lit(False)))
    vert_b = (own.join(pairs.withColumnRenamed("rec_b", "rec_id"), "rec_id")
              .select("rec_a", F.col("rec_id").alias("rec_b"), "x", "y")
              .withColumn("need_a", F.lit(True)))
    pc = contacts.filter(F.col("piece").isNotNull())
    px, py = F.col("piece.p.x"), F.col("piece.p.y")
    qx, qy = F.col("piece.q.x"), F.col("piece.q.y")
    ln = F.sqrt((qx - px) * (qx - px) + (qy - py) * (qy - py))
    nx, ny = -(qy - py) / ln, (qx - px) / ln
    mx, my = (px + qx) / 2, (py + qy) / 2
    sides = pc.select("rec_a", "rec_b", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("s"),
                      mx.alias("mx"), my.alias("my"), nx.alias("nx"), ny.alias("ny"))
    side = sides.select("rec_a", "rec_b",
                        (F.col("mx") + F.col("s") * SIDE_PROBE_DEGREES * F.col("nx")).alias("x"),
                        (F.col("my") + F.col("s") * SIDE_PROBE_DEGREES * F.col("ny")).alias("y"),
                        F.lit(None).cast("boolean").alias("need_a"))
    return (vert.unionByName(vert_b).unionByName(side)
            .unionByName(_between_contacts(contacts, "edge_a", False))
            .unionByName(_between_contacts(contacts, "edge_b", True)))


def shared_border_parts(outlines: DataFrame, grid_deg: float = EDGE_GRID_DEGREES) -> DataFrame:
    """One row per touching record pair: names, ``segments`` (common pieces,
    cut at every vertex of either boundary, ordered end points) and ``points``
    (common points on no common piece), plus ``border_length_deg``."""
    valid = outlines.filter("valid")
    contacts = _pair_contacts(_edge_pairs(valid, grid_deg))
    probes = _probes(valid, contacts)
    # Which records strictly contain each probe point.
    probe_hits = polygons.locate_points(
        probes.withColumn("_x", F.col("x")).withColumn("_y", F.col("y")), valid, "_x", "_y",
        mode="contains", keep_rec_id=True)
    inside = probe_hits.groupBy("rec_a", "rec_b", "x", "y", "need_a").agg(
        F.collect_set("rec_id").alias("recs"))
    in_a = F.array_contains("recs", F.col("rec_a"))
    in_b = F.array_contains("recs", F.col("rec_b"))
    overlap = (F.when(F.col("need_a").isNull(), in_a & in_b)
               .when(F.col("need_a"), in_a).otherwise(in_b))
    bad = inside.filter(overlap).select("rec_a", "rec_b").distinct()
    per_pair = (contacts.groupBy("rec_a", "rec_b", "plate", "neighbor_plate")
                .agg(F.bool_or("proper").alias("crosses"),
                     F.array_distinct(F.collect_list(
                         F.when(F.col("piece").isNotNull(),
                                _ordered(F.col("piece.p"), F.col("piece.q"))))).alias("segments"),
                     F.array_distinct(F.collect_list("point")).alias("_pts")))
    touching = (per_pair.join(bad, ["rec_a", "rec_b"], "left_anti")
                .filter(~F.col("crosses") &
                        ((F.size("segments") > 0) | (F.size("_pts") > 0))))
    seg_len = F.aggregate("segments", F.lit(0.0), lambda acc, s: acc + F.sqrt(
        (s["x2"] - s["x1"]) * (s["x2"] - s["x1"]) + (s["y2"] - s["y1"]) * (s["y2"] - s["y1"])))
    lone = F.filter("_pts", lambda p: ~F.exists("segments", lambda s: geo.on_segment(
        s, p["x"], p["y"])))
    # One row per touching pair: bounded by the outline table, reused by every
    # border report, so it is kept once computed.
    return touching.select("rec_a", "rec_b", "plate", "neighbor_plate", "segments",
                           lone.alias("points"), seg_len.alias("border_length_deg")) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def border_line_work(parts: DataFrame) -> DataFrame:
    """Per border row, all its common pieces as segments (points as zero-length)."""
    pts = F.transform("points", lambda p: F.struct(p["x"].alias("x1"), p["y"].alias("y1"),
                                                   p["x"].alias("x2"), p["y"].alias("y2")))
    return parts.select("plate", "neighbor_plate", F.concat("segments", pts).alias("lines"))


def _with_lines(borders: DataFrame) -> DataFrame:
    """The borders of ``_cands`` and, in an array of its own, their line work as ``_lines``."""
    return (borders.withColumn("_lines", F.transform("_cands", lambda c: c["lines"]))
            .withColumn("_cands", F.transform("_cands", lambda c: c.dropFields("lines"))))


def nearest_border(points: DataFrame, line_work: DataFrame, px: str, py: str,
                   plate_col: str = "plate_name", symmetric: bool = False,
                   max_segments: int = 2_000_000) -> DataFrame:
    """Adds ``best``: the nearest border of the row's plate as
    ``struct<d6, plate, neighbor_plate, distance_km>`` (d6 the distance rounded
    to 1e-6 km, the comparison key). Candidates are border rows whose ``plate``
    is the row's plate; with ``symmetric`` also rows whose ``neighbor_plate``
    is. NULL without candidates. Borders are grouped per plate and broadcast
    (size checked), so the point table is not shuffled.
    """
    line_work = line_work.withColumn("lines", geo.spans(F.col("lines")))
    lw = line_work.select(F.col("plate").alias("_key"), "plate", "neighbor_plate", "lines")
    if symmetric:
        lw = lw.unionByName(line_work.select(F.col("neighbor_plate").alias("_key"), "plate",
                                             "neighbor_plate", "lines"))
    per_plate = bounded_broadcast(
        _with_lines(lw.groupBy("_key").agg(F.collect_list(F.struct("plate", "neighbor_plate", "lines"))
                                           .alias("_cands"))), max_segments,
        F.aggregate("_lines", F.lit(0), lambda a, lines: a + F.size(lines)))
    j = points.join(per_plate, points[plate_col] == per_plate["_key"], "left")
    x, y = F.col(px), F.col(py)
    # Staged, because the array functions run interpreted and a repeated
    # sub-expression would be evaluated again for every reference. Rounding is
    # slow, so only distances that may round to the smallest one get that far.
    angles = F.transform(F.col("_closest"), lambda cp: geo.haversine(x, y, cp["x"], cp["y"]))
    near = F.filter(F.zip_with("_cands", "_km", lambda c, d: F.struct(
        c["plate"].alias("plate"), c["neighbor_plate"].alias("neighbor_plate"), d.alias("d"))),
        lambda c: F.coalesce(c["d"] <= F.col("_limit"), F.lit(True)))
    best = F.array_min(F.transform(near, lambda c: F.struct(
        F.round(c["d"], 6).alias("d6"), c["plate"].alias("plate"),
        c["neighbor_plate"].alias("neighbor_plate"), c["d"].alias("distance_km"))))
    staged = (j.withColumn("_closest", geo.closest_places(F.col("_lines"), x, y))
              .withColumn("_km", F.transform(angles, lambda h: geo.haversine_km(h)))
              .withColumn("_limit", F.array_min("_km") + 2e-6))
    return with_computed(staged, {"best": best}).drop(
        "_key", "_cands", "_lines", "_closest", "_km", "_limit")


def borders_within(points: DataFrame, line_work: DataFrame, px: str, py: str,
                   limit_km: float, plate_col: str = "plate_name",
                   max_segments: int = 2_000_000) -> DataFrame:
    """One row per point and border of its plate lying under ``limit_km``, with
    ``neighbor_plate`` and ``distance_km``."""
    lw = bounded_broadcast(
        _with_lines(line_work.withColumn("lines", geo.spans(F.col("lines"))).groupBy("plate")
                    .agg(F.collect_list(F.struct("neighbor_plate", "lines")).alias("_cands"))), max_segments,
        F.aggregate("_lines", F.lit(0), lambda a, lines: a + F.size(lines)))
    j = points.join(lw, points[plate_col] == lw["plate"]).drop(lw["plate"])
    x, y = F.col(px), F.col(py)
    closest = geo.closest_places(F.col("_lines"), x, y)
    scored = F.zip_with("_cands", "_closest", lambda c, cp: F.struct(
        c["neighbor_plate"].alias("neighbor_plate"),
        geo.sphere_km(x, y, cp["x"], cp["y"]).alias("distance_km")))
    near = F.filter(F.col("_scored"), lambda s: s["distance_km"] < limit_km)
    staged = j.withColumn("_closest", closest).withColumn("_scored", scored)
    return (staged.withColumn("_n", F.explode(near)).drop("_cands", "_lines", "_closest", "_scored")
             .withColumn("neighbor_plate", F.col("_n.neighbor_plate"))
             .withColumn("distance_km", F.col("_n.distance_km")).drop("_n"))
