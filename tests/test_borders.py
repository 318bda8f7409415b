import datetime as dt
import json
import math

import pytest

from seisflow.operators import borders as B
from seisflow.operators import polygons
from seisflow.plans import borders as PB
from seisflow.streaming import stored as ST


def sq(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def parts_of(spark, rows):
    o = polygons.parse_outlines(spark.createDataFrame(rows, "plate_name string, wkt string"))
    return B.shared_border_parts(o)


def test_edge_and_corner_contact(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(10, 10, 20, 20))])
    got = {(r["plate"], r["neighbor_plate"]): r for r in p.collect()}
    assert set(got) == {("A", "B"), ("B", "C"), ("A", "C")}
    assert got[("A", "B")]["border_length_deg"] == pytest.approx(10.0)
    assert got[("B", "C")]["border_length_deg"] == pytest.approx(10.0)
    assert got[("A", "C")]["border_length_deg"] == 0.0
    assert [(q["x"], q["y"]) for q in got[("A", "C")]["points"]] == [(10.0, 10.0)]
    segs = PB.shared_border_segments(p).filter("plate = 'A' and neighbor_plate = 'B'").collect()
    assert [(s["x1"], s["y1"], s["x2"], s["y2"]) for s in segs] == [(10.0, 0.0, 10.0, 10.0)]


def test_overlapping_or_identical_records_do_not_touch(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(5, 5, 15, 15)),
                         ("C", sq(20, 0, 30, 10)), ("D", sq(20, 0, 30, 10))])
    assert p.count() == 0


def test_an_inscribed_record_does_not_touch(spark):
    inscribed = "POLYGON ((5 0, 10 5, 5 10, 0 5, 5 0))"
    outside = "POLYGON ((10 5, 15 0, 20 5, 15 10, 10 5))"
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", inscribed), ("C", outside)])
    got = {(r["plate"], r["neighbor_plate"]) for r in p.collect()}
    assert got == {("A", "C"), ("B", "C")}


def test_partial_edge_overlap_without_common_vertex(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 2, 14, 6))])
    segs = PB.shared_border_segments(p).collect()
    assert [(s["x1"], s["y1"], s["x2"], s["y2"]) for s in segs] == [(10.0, 2.0, 10.0, 6.0)]
    assert p.first()["border_length_deg"] == pytest.approx(4.0)


def test_hole_filled_by_another_record(spark):
    outer = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
    p = parts_of(spark, [("Outer", outer), ("Inner", sq(4, 4, 6, 6))])
    got = p.collect()
    assert len(got) == 1 and (got[0]["plate"], got[0]["neighbor_plate"]) == ("Inner", "Outer")
    assert got[0]["border_length_deg"] == pytest.approx(8.0)


def test_same_name_records_never_pair(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("A", sq(10, 0, 20, 10))])
    assert p.count() == 0


def test_nearest_border_is_one_sided_by_default(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(20, 0, 30, 10))])
    quakes = spark.createDataFrame([("e1", 1.0, 10.5, "B"), ("e2", 1.0, 0.5, "A")],
                                   "id string, latitude float, longitude float, plate_name string")
    one = {r["id"]: (r["plate"], r["neighbor_plate"]) for r in PB.nearest_border(quakes, p).collect()}
    both = {r["id"]: (r["plate"], r["neighbor_plate"])
            for r in PB.nearest_border(quakes, p, symmetric=True).collect()}
    assert one == {"e1": ("B", "C"), "e2": ("A", "B")}
    assert both == {"e1": ("A", "B"), "e2": ("A", "B")}


def test_nearest_border_over_all_rows_of_an_id(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(0, 10, 10, 20))])
    # One event id with two versions at different places: the nearer border wins.
    quakes = spark.createDataFrame([("e", 5.0, 9.0, "A"), ("e", 9.0, 5.0, "A")],
                                   "id string, latitude float, longitude float, plate_name string")
    got = PB.nearest_border(quakes, p).collect()
    assert len(got) == 1
    assert (got[0]["plate"], got[0]["neighbor_plate"]) == ("A", "B")
    assert got[0]["distance_km"] == pytest.approx(111.195 * 1.0 * 0.99619, rel=1e-3)


def test_plate_border_summary_counts_both_sides(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(10, 10, 20, 20))])
    got = {r["plate_name"]: (r["neighbors"], r["edge_neighbors"], r["total_border_length_deg"])
           for r in PB.plate_border_summary(p).collect()}
    assert got["A"] == (2, 1, pytest.approx(10.0))
    assert got["B"] == (2, 2, pytest.approx(20.0))
    assert got["C"] == (2, 1, pytest.approx(10.0))


def test_border_activity_by_year(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(0, 10, 10, 20))])
    quakes = spark.createDataFrame(
        [("e1", "2001-01-01", 7.5, 5.0, 9.0, "A"), ("e2", "2001-02-01", 7.1, 4.0, 9.5, "A"),
         ("e3", "2001-03-01", 2.0, 9.0, 5.0, "A"), ("e4", "2001-03-01", 0.05, 9.0, 5.0, "A"),
         ("e5", "2002-01-01", 8.0, 9.0, 5.0, "A"), ("e6", "2002-01-01", 3.0, 9.0, 5.0, None)],
        "id string, day string, magnitude float, latitude float, longitude float, plate_name string"
    ).selectExpr("*", "cast(day as timestamp) as time", "'earthquake' as type")
    peak = PB.peak_plate_borders(quakes, p)
    assert [tuple(r) for r in peak.collect()] == [(2001, "A", "B", 2), (2001, "A", "C", 1)]
    assert [tuple(r) for r in PB.top_peak_borders(peak, 1).collect()] == [(2001, "A", "B", 2)]
    assert [tuple(r) for r in PB.yearly_border_activity(quakes, p).collect()] == [
        (2001, "A", "B", 2), (2001, "A", "C", 1), (2002, "A", "C", 1)]


def test_borders_within_a_distance(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10)), ("C", sq(0, 10, 10, 20))])
    points = spark.createDataFrame([(1, "A", 9.5, 9.5), (2, "A", 9.5, 5.0), (3, "A", 5.0, 5.0), (4, None, 9.5, 9.5),
                                    (5, "C", 5.0, 10.1)], "i int, plate_name string, px double, py double")
    found = B.borders_within(points, B.border_line_work(p), "px", "py", limit_km=100.0).collect()
    # Half a degree is 55.6 km along a meridian, and less along a parallel. Borders belong to the smaller name.
    degree = math.pi * 6371.008 / 180
    want = {(1, "B"): degree / 2 * math.cos(math.radians(9.5)), (1, "C"): degree / 2,
            (2, "B"): degree / 2 * math.cos(math.radians(5))}
    assert {(r.i, r.neighbor_plate): r.distance_km for r in found} == pytest.approx(want, rel=1e-4)


def test_hotspots_count_first_messages_near_a_border(spark):
    p = parts_of(spark, [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10))])
    outlines = polygons.parse_outlines(spark.createDataFrame(
        [("A", sq(0, 0, 10, 10)), ("B", sq(10, 0, 20, 10))], "plate_name string, wkt string"))
    start = dt.datetime(2026, 6, 1)
    # Made-up messages: id, longitude and second of arrival; "a" comes twice, "c" is far from the border.
    sent = [("a", "9.5", 1), ("a", "9.9", 2), ("b", "9.0", 3), ("c", "5", 4), ("d", "9.5", 70)]
    topic = spark.createDataFrame([
        (i.encode(), json.dumps({"ID": i, "LONGITUDE": x, "LATITUDE": "5"}).encode(), "tsunamis", 0, n,
         start + dt.timedelta(seconds=s), 0, "f", n) for n, (i, x, s) in enumerate(sent)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, _file string, _pos bigint")
    peak = spark.createDataFrame([("A", "B", 7)], "plate string, neighbor_plate string, total_occurrences long")
    found = ST.border_hotspots(topic, outlines, B.border_line_work(p), peak).orderBy("window_start").collect()
    km = math.pi * 6371.008 / 180 * math.cos(math.radians(5))
    # One degree of longitude is 110.8 km here, so "b" is too far as well.
    assert [tuple(r)[2:6] for r in found] == [("A", "B", 7, 1), ("A", "B", 7, 1)]
    assert [r.avg_km_to_border_1m for r in found] == pytest.approx([km / 2, km / 2], rel=1e-4)
