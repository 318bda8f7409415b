"""Declustering against taking turns one by one, on made-up catalogues with ties and swarms."""

import datetime as dt
import math
import random

import pytest

from seisflow.plans import declustering

SCHEMA = "id string, time timestamp, longitude double, latitude double, magnitude double, type string"
START = dt.datetime(1990, 1, 1)


def made_up(seed):
    draw = random.Random(seed)
    spots = [(draw.uniform(-180, 180), draw.uniform(-80, 80)) for _ in range(4)] + [(179.9, 0.0), (30.0, 89.9)]
    rows = []
    for i in range(300):
        lon, lat = draw.choice(spots)
        swarm = i % 3 == 0
        rows.append((f"e{draw.randrange(10**6)}-{i}", START + dt.timedelta(hours=draw.randrange(200 if swarm else 90_000)),
                     (lon + draw.uniform(-0.6, 0.6) + 180) % 360 - 180, max(-90.0, min(90.0, lat + draw.uniform(-0.6, 0.6))),
                     draw.choice([-0.5, 0.5, 2.0, 2.0, 3.5, 4.0, 5.5, 6.4, 6.5, 7.5]), "earthquake"))
    return rows


def one_by_one(rows):
    def km(a, b):
        p, q = math.radians(a[3]), math.radians(b[3])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.008 * math.asin(min(1, math.sqrt(h)))

    owner = {}
    for a in sorted(rows, key=lambda r: (-r[4], r[1], r[0])):
        if a[0] in owner:
            continue
        m = a[4]
        days = 10 ** (0.032 * m + 2.7389 if m >= 6.5 else 0.5409 * m - 0.547)
        for b in rows:
            if b[0] not in owner and abs((b[1] - a[1]) / dt.timedelta(days=1)) <= days and km(a, b) <= 10 ** (0.1238 * m + 0.983):
                owner[b[0]] = a[0], "mainshock" if a is b else "foreshock" if b[1] < a[1] else "aftershock"
    return {(i, *o) for i, o in owner.items()}


@pytest.mark.parametrize("seed,crowd", [(1, 64), (2, 1), (3, 6)])
def test_same_as_taking_turns(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(declustering, "CROWD", crowd)
    rows = made_up(seed)
    found = declustering.decluster(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == one_by_one(rows)


def test_incomplete_events_and_none(spark):
    rows = [("a", START, 1.0, 1.0, None, "earthquake"), ("b", None, 1.0, 1.0, 5.0, "earthquake"),
            ("c", START, 1.0, 1.0, 5.0, "explosion"), ("d", START, 1.0, 1.0, 5.0, "earthquake")]
    events = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in declustering.decluster(events).collect()] == [("d", "d", "mainshock")]
    assert declustering.decluster(events.where("id = 'a'")).count() == 0


def test_few_copies_are_sent(spark):
    events = spark.range(2000).selectExpr(
        "id as turn", "id * 86400000000 as micros", "id * 0.17 - 170 as longitude", "id % 160 - 80.0D as latitude",
        "(id % 70) / 10 as magnitude")
    grid = declustering.Grid.of(spark, declustering.WIDE_CLASSES, 7.0, declustering.WIDE)
    assert declustering._claims(events, grid).count() < 10 * 2000
    assert declustering._probes(events, grid).count() <= 4 * 2000
