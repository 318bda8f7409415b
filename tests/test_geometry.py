import math
import random

import pytest
from pyspark.sql import functions as F

from seisflow.functions import geo
from seisflow.operators import borders, polygons
from seisflow.plans import jobs, prepare


def outlines_of(spark, rows):
    return polygons.parse_outlines(spark.createDataFrame(rows, "plate_name string, wkt string"))


def points_of(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "pid int, px double, py double")


SQUARE_WITH_HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"


def test_parse_valid_and_invalid_records(spark):
    # Made-up outlines; "trunc", "thin" and "none" are deliberately broken records.
    rows = [
        ("a", "polygon((0 0,1 0,1 1,0 1,0 0))"),
        ("open", "POLYGON ((0 0, 1 0, 1 1, 0 1))"),
        ("dup", "POLYGON ((0 0, 1 0, 1 0, 1 1, 0 1, 0 0))"),
        ("multi", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.1, 5.8 5.1, 5.8 5.7, 5.2 5.1)))"),
        ("holed", SQUARE_WITH_HOLE),
        ("trunc", "POLYGON ((0 0, 1 0, 1 1, 0"),
        ("thin", "POLYGON ((0 0, 1 1, 0 0))"),
        ("none", None),
    ]
    got = {r["plate_name"]: r for r in outlines_of(spark, rows).collect()}
    assert got["a"]["valid"] and got["a"]["parts"] == 1 and got["a"]["holes"] == 0
    assert got["open"]["rings"][0][0][-1] == got["open"]["rings"][0][0][0]
    assert len(got["open"]["rings"][0][0]) == 5
    assert len(got["dup"]["rings"][0][0]) == 5
    assert got["multi"]["parts"] == 2 and got["multi"]["holes"] == 1
    assert got["holed"]["holes"] == 1
    for bad in ("trunc", "thin", "none"):
        assert not got[bad]["valid"] and got[bad]["error"]
        assert got[bad]["parts"] is None


def test_boundary_edges_numbering(spark):
    edges = polygons.boundary_edges(outlines_of(spark, [("h", SQUARE_WITH_HOLE)])).collect()
    assert len(edges) == 8
    outer = sorted((e["seq"], e["x1"], e["y1"]) for e in edges if e["ring"] == 0)
    assert outer[0] == (1, 0.0, 0.0) and outer[-1][0] == 4
    assert {e["part"] for e in edges} == {1}


def test_covers_and_contains_with_hole(spark):
    o = outlines_of(spark, [("sq", SQUARE_WITH_HOLE)])
    pts = points_of(spark, [(1, 1), (5, 5), (4, 5)])
    cov = {r["pid"]: r["plate_name"] for r in
           polygons.locate_points(pts, o, "px", "py", "covers").collect()}
    con = {r["pid"]: r["plate_name"] for r in
           polygons.locate_points(pts, o, "px", "py", "contains").collect()}
    assert cov == {0: "sq", 1: None, 2: "sq"}
    assert con == {0: "sq", 1: None, 2: None}


def test_bow_tie_counts_both_loops(spark):
    o = outlines_of(spark, [("bow", "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))")])
    area = polygons.even_odd_area(o).first()["area_deg2"]
    assert area == pytest.approx(2.0)
    pts = points_of(spark, [(0.25, 1), (1, 0.25)])
    got = {r["pid"]: r["plate_name"] for r in
           polygons.locate_points(pts, o, "px", "py", "covers").collect()}
    assert got == {0: "bow", 1: None}


def test_area_with_hole_and_multipart(spark):
    o = outlines_of(spark, [("h", SQUARE_WITH_HOLE),
                            ("m", "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((5 5, 6 5, 6 6, 5 5)))")])
    got = {r["rec_id"]: r["area_deg2"] for r in polygons.even_odd_area(o).collect()}
    names = {r["rec_id"]: r["plate_name"] for r in o.collect()}
    by_name = {names[k]: v for k, v in got.items()}
    assert by_name["h"] == pytest.approx(96.0)
    assert by_name["m"] == pytest.approx(4.5)


def test_point_on_shared_edge(spark):
    o = outlines_of(spark, [("A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"),
                            ("B", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))")])
    pts = points_of(spark, [(10, 5)])
    cov = polygons.locate_points(pts, o, "px", "py", "covers", keep_rec_id=True)
    dist = polygons.boundary_distance(cov, o, "px", "py").collect()
    assert sorted(r["plate_name"] for r in dist) == ["A", "B"]
    assert all(r["distance_km"] == 0.0 for r in dist)
    con = polygons.locate_points(pts, o, "px", "py", "contains").collect()
    assert [r["plate_name"] for r in con] == [None]


def test_null_point_keeps_one_row(spark):
    o = outlines_of(spark, [("A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))")])
    pts = spark.createDataFrame([(0, None, 5.0)], "pid int, px double, py double")
    got = polygons.locate_points(pts, o, "px", "py", "covers").collect()
    assert len(got) == 1 and got[0]["plate_name"] is None


def test_sphere_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (179.5, 0.0, -179.5, 0.0),
                                (None, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.sphere_km(*[F.col(c) for c in "abcd"])).collect()]
    assert got[0] == pytest.approx(111.195, abs=1e-3)
    assert got[1] == pytest.approx(111.195, abs=1e-3)
    assert got[2] is None


def test_closest_point_is_planar(spark):
    edges = spark.createDataFrame([([(0.0, 0.0, 10.0, 0.0), (10.0, 0.0, 10.0, 10.0)],)],
                                  "e array<struct<x1:double,y1:double,x2:double,y2:double>>")
    got = edges.select(geo.closest_point(F.col("e"), F.lit(3.0), F.lit(-2.0)).alias("c")).first()["c"]
    assert (got["x"], got["y"], got["d2"]) == (3.0, 0.0, 4.0)


def _even_odd(rings, x, y):
    inside, on = False, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                on = True
            if (y1 > y) != (y2 > y) and (x1 + (y - y1) * (x2 - x1) / (y2 - y1)) > x:
                inside = not inside
    return inside, on


def test_location_matches_brute_force(spark, small):
    raw = spark.read.parquet(f"{small}/plate_shapes.parquet")
    o = polygons.parse_outlines(raw)
    recs = [(r["plate_name"], [[(v["x"], v["y"]) for v in ring] for part in r["rings"] for ring in part])
            for r in o.filter("valid").collect()]
    rnd = random.Random(7)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(400)]
    # Vertices of the outlines themselves, which lie on borders and corners.
    pts += [recs[i][1][0][j] for i in range(0, len(recs), 5) for j in range(0, 4)]
    expect = {}
    for i, (x, y) in enumerate(pts):
        names = sorted(n for n, rings in recs if any(_even_odd(rings, x, y)))
        expect[i] = names or [None]
    got = {}
    for r in polygons.locate_points(points_of(spark, pts), o, "px", "py", "covers").collect():
        got.setdefault(r["pid"], []).append(r["plate_name"])
    got = {k: sorted(v, key=lambda s: (s is None, s)) for k, v in got.items()}
    assert got == expect


def test_wkt_export_round_trip(spark, small):
    raw = spark.read.parquet(f"{small}/plate_shapes.parquet")
    exported = jobs.outline_wkt(polygons.parse_outlines(raw))
    before = prepare.load_plate_outlines(raw).filter("valid")
    after = prepare.load_plate_outlines(exported)
    cols = ["plate_name", "valid", "parts", "holes", "error"]
    key = lambda r: (r["plate_name"], r["parts"], round(r["area_deg2"], 6))
    assert sorted(map(key, before.collect())) == sorted(map(key, after.collect()))
    assert sorted(before.select(cols).collect()) == sorted(after.select(cols).collect())
    again = polygons.parse_outlines(exported).select("plate_name", "rings").collect()
    first = polygons.parse_outlines(raw).filter("valid").select("plate_name", "rings").collect()
    assert sorted(map(str, again)) == sorted(map(str, first))


def test_km_to_degrees():
    assert geo.km_to_lat_degrees(100.0) == pytest.approx(100 / (2 * math.pi * 6371.008) * 360)


@pytest.mark.parametrize("mode", ["covers", "contains"])
def test_large_outlines_meet_points_by_cells(spark, small, mode):
    o = polygons.parse_outlines(spark.read.parquet(f"{small}/plate_shapes.parquet"))
    corners = [(r.x1, r.y1) for r in polygons.boundary_edges(o).select("x1", "y1").distinct().collect()]
    rnd = random.Random(6)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(1500)] + corners
    points = points_of(spark, pts).union(spark.sql("select -1, null, 1.0d union all select -2, 5.0d, null"))
    by_strip = polygons.locate_points(points, o, "px", "py", mode, keep_rec_id=True)
    by_cell = polygons.locate_points(points, o, "px", "py", mode, keep_rec_id=True, max_index_edges=0)
    assert sorted(map(str, by_cell.collect())) == sorted(map(str, by_strip.collect()))
    plan = by_cell._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("InMemoryTableScan")[0]
    assert all("column" in line for line in plan.split("\n") if "SortMergeJoin" in line)


def test_closest_points_take_each_value_once(spark):
    lines = [(0.0, 0.0, 4.0, 1.0), (2.0, 2.0, 2.0, 2.0), (-3.0, 5.0, -1.0, -7.0), (0.5, 3.0, 0.5, 9.0)]
    rows = spark.createDataFrame([(lines, x / 3, y / 7) for x in range(-9, 10, 3) for y in range(-9, 10, 2)] + [(lines, None, 1.0)],
                                 "e array<struct<x1:double,y1:double,x2:double,y2:double>>, px double, py double")
    e, px, py = F.col("e"), F.col("px"), F.col("py")
    e_spans = geo.spans(e)
    each = F.array(*[geo.closest_on_segment(e[i], px, py) for i in range(len(lines))])
    found = rows.select(geo.closest_on_spans(e_spans, px, py).alias("a"), F.array_min(each).alias("b"),
                        geo.squared_distances(e_spans, px, py).alias("c"), F.transform(each, lambda s: s["d2"]).alias("d")).collect()
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in found)
    # A repeated expression would be evaluated again for every segment of every point.
    assert str(geo.closest_on_spans(e_spans, px, py)).count("px") <= 3


def test_batches_of_points_find_the_same_closest_places(spark):
    lines = [[(0.0, 0.0, 4.0, 1.0), (2.0, 2.0, 2.0, 2.0)], [(-3.0, 5.0, -1.0, -7.0)], [],
             [(1.0, 0.0, 1.0, 9.0), (-1.0, 0.0, -1.0, 9.0), (0.5, 3.0, 0.5, 9.0)]]
    points = [(x / 3, y / 7) for x in range(-9, 10, 3) for y in range(-9, 10, 2)]
    rows = spark.createDataFrame([(lines, *p) for p in points] + [(None, 1.0, 1.0), ([], 1.0, 1.0)],
                                 "b array<array<struct<x1:double,y1:double,x2:double,y2:double>>>, px double, py double")
    px, py = F.col("px"), F.col("py")
    rows = rows.withColumn("s", F.transform("b", geo.spans)).withColumn("all", F.flatten("s"))
    each = F.transform("s", lambda s: geo.closest_on_spans(s, px, py))
    d2s = geo.squared_distances(F.col("all"), px, py)
    found = rows.select(
        geo.closest_places(F.col("s"), px, py).alias("a"), F.transform(each, lambda c: F.when(
            c.isNotNull(), F.struct(c["x"].alias("x"), c["y"].alias("y")))).alias("b"),
        geo.nearest_span(F.col("all"), px, py).alias("c"), F.array_position(d2s, F.array_min(d2s)).alias("d")).collect()
    assert len(found) == len(points) + 2
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in found)


def test_border_distances_are_computed_in_batches(spark):
    lines = spark.createDataFrame([("a", "b", [(0.0, 0.0, 0.0, 9.0)]), ("a", "c", [(5.0, 0.0, 5.0, 9.0)])],
                                  "plate string, neighbor_plate string, lines array<struct<x1:double,y1:double,x2:double,y2:double>>")
    points = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.5, 0.0), ("b", 1.0, 1.0)], "plate_name string, px double, py double")
    found = borders.nearest_border(points, lines, "px", "py")
    assert [r["best"] and r["best"]["neighbor_plate"] for r in found.collect()] == ["b", "b", None]
    assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()


def test_points_meet_only_the_records_of_their_cell(spark):
    # Forty made-up squares side by side: all lie at the latitude of every point.
    outlines = outlines_of(spark, [(f"p{i}", f"POLYGON (({i} 0, {i + 1} 0, {i + 1} 1, {i} 1, {i} 0))") for i in range(40)])
    points = points_of(spark, [(i + 0.5, 0.5) for i in range(40)])
    found = polygons.locate_points(points, outlines, "px", "py")
    assert {(r["pid"], r["plate_name"]) for r in found.collect()} == {(i, f"p{i}") for i in range(40)}
    joins = found._jdf.queryExecution().optimizedPlan().toString()
    assert "column" in joins and "rightHint=(strategy=broadcast)" in joins
