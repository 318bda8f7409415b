import datetime as dt
import math
import random

from seisflow.operators.spacetime import space_time_pairs

R_KM = 6371.008


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R_KM * math.asin(math.sqrt(min(1.0, h)))


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, time timestamp, longitude double, latitude double")


def brute(rows, anchors):
    out = set()
    for a in anchors:
        for e in rows:
            dd = (e[1].date() - a[1].date()).days
            if -3 <= dd <= 7 and hav(a[2], a[3], e[2], e[3]) <= 100.0:
                out.add((a[0], e[0], dd))
    return out


def test_day_window_edges(spark):
    t0 = dt.datetime(2000, 5, 10, 12)
    rows = [("m", t0, 10.0, 10.0)] + [(f"d{d}", t0 + dt.timedelta(days=d), 10.01, 10.0)
                                      for d in (-4, -3, 0, 7, 8)]
    df = frame(spark, rows)
    got = {(r["m_id"], r["e_id"], r["day_diff"])
           for r in space_time_pairs(df.filter("id = 'm'"), df).collect()}
    assert got == {("m", "m", 0), ("m", "d-3", -3), ("m", "d0", 0), ("m", "d7", 7)}


def test_antimeridian_and_pole(spark):
    t0 = dt.datetime(2010, 1, 1)
    rows = [("a", t0, 179.9, 0.0), ("b", t0, -179.9, 0.0),
            ("c", t0, 0.0, 89.9), ("d", t0, 180.0, 89.9)]
    df = frame(spark, rows)
    got = {(r["m_id"], r["e_id"]) for r in space_time_pairs(df, df).collect()}
    assert {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")} <= got
    assert ("a", "c") not in got


def test_binned_join_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(1990, 1, 1)
    rows = []
    for i in range(600):
        lat = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(86, 90), rnd.uniform(-1, 1)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(178, 180), rnd.uniform(-180, -178)])
        rows.append((f"e{i}", base + dt.timedelta(hours=rnd.uniform(0, 24 * 40)), lon, lat))
    # A dense cluster so that many pairs exist.
    for i in range(200):
        rows.append((f"c{i}", base + dt.timedelta(hours=rnd.uniform(0, 24 * 12)),
                     30 + rnd.uniform(-1, 1), -20 + rnd.uniform(-1, 1)))
    anchors = rows[::7]
    ids = {a[0] for a in anchors}
    df = frame(spark, rows)
    got = {(r["m_id"], r["e_id"], r["day_diff"]) for r in
           space_time_pairs(df.filter(df.id.isin(list(ids))), df).collect()}
    assert got == brute(rows, anchors)
    assert len(got) > len(anchors)
