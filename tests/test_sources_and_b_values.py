"""Sources of tsunamis and b-values against plain loops, and hand-worked cases."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from seisflow import queries as Q
from seisflow.plans import reports, sources


def test_b_values(spark, small):
    quakes = Q.quakes(spark, small).cache()
    plates = defaultdict(Counter)
    for r in quakes.where("type = 'earthquake'").select("plate_name", F.col("magnitude").cast("string").alias("m")).collect():
        if r.plate_name and r.m:
            plates[r.plate_name][Decimal(r.m).quantize(Decimal("0.1"), ROUND_HALF_UP)] += 1
    found = {r.plate_name: r for r in reports.plate_b_values(quakes).collect()}
    assert found.keys() == plates.keys()
    for plate, steps in plates.items():
        complete = max(steps, key=lambda s: (steps[s], s))
        above = {s: n for s, n in steps.items() if s >= complete}
        total = sum(above.values())
        b = math.log10(math.e) / (float(sum(s * n for s, n in above.items()) / total) - (float(complete) - 0.05))
        r = found[plate]
        assert (r.completeness_magnitude, r.total_occurrences) == (float(complete), total) and math.isclose(r.b_value, b)


def test_halves_are_rounded_as_written(spark):
    rows = [("p", m, "earthquake") for m in (2.35, -0.25, 2.4)] + [("q", -0.25, "earthquake")]
    found = reports.plate_b_values(spark.createDataFrame(rows, "plate_name string, magnitude float, type string"))
    assert {r.plate_name: (r.completeness_magnitude, r.total_occurrences) for r in found.collect()} == {
        "p": (2.4, 2), "q": (-0.3, 1)}


def test_sources_of_tsunamis(spark):
    # Made up: the strongest earthquake within a day and 100 km, the smaller id of two.
    tsunamis = spark.createDataFrame([
        ("1", "Earthquake", "2001", "3", "1", "10", "20"), ("2", "Earthquake", "2001", "2", "30", "10", "20"),
        ("3", "earthquake", "2001", "3", "1", "10", "20"), ("4", "Earthquake", "2001", "3", None, "10", "20"),
        ("5", "Earthquake", "-50", "3", "1", "10", "20"), ("6", "Earthquake", "2001", "3", "1", "", "20")],
        "ID string, CAUSE string, YEAR string, MONTH string, DAY string, LATITUDE string, LONGITUDE string")
    at = dt.datetime(2001, 2, 28, 0, 5)
    quakes = spark.createDataFrame([
        ("b", at, 10.1, 20.0, 7.0, "earthquake"), ("a", at + dt.timedelta(days=2), 10.0, 20.5, 7.0, "earthquake"),
        ("c", at, 11.0, 20.0, 8.0, "earthquake"), ("d", at - dt.timedelta(minutes=6), 10.0, 20.0, 9.0, "earthquake"),
        ("e", at, 10.0, 20.0, 9.0, "explosion"), ("f", at, 10.0, 20.0, None, "earthquake")],
        "id string, time timestamp, latitude float, longitude float, magnitude float, type string")
    found = {r.tsunami_id: (r.quake_id, r.magnitude, r.day_diff) for r in
             sources.tsunami_source_quakes(tsunamis, quakes).collect()}
    assert found == {"1": ("a", 7.0, 1), **{i: (None, None, None) for i in "2456"}}
