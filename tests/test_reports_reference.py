"""Each batch report against its reference SQL, run by DuckDB over the same
prepared events (computed once by Spark from the sf0.01 tables)."""

import math

import duckdb
import pytest

from seisflow import queries as Q
from seisflow.plans import aftershocks as AF
from seisflow.plans import reference_sql as S
from seisflow.plans import reports as RP

CASES = [
    ("plate_statistics", RP.plate_statistics, S.PLATE_STATISTICS_SQL),
    ("yearly_explosion_counts", RP.yearly_explosion_counts, S.YEARLY_EXPLOSION_COUNTS_SQL),
    ("decade_magnitude_distribution", RP.decade_magnitude_distribution,
     S.DECADE_MAGNITUDE_DISTRIBUTION_SQL),
    ("seasonal_plate_activity", RP.seasonal_plate_activity, S.SEASONAL_PLATE_ACTIVITY_SQL),
    ("magnitude_distance_to_plate_boundary", RP.magnitude_distance_to_plate_boundary,
     S.MAGNITUDE_DISTANCE_TO_PLATE_BOUNDARY_SQL),
    ("stations_error_analysis", RP.stations_error_analysis, S.STATIONS_ERROR_ANALYSIS_SQL),
    ("measurement_quality_over_decades", RP.measurement_quality_over_decades,
     S.MEASUREMENT_QUALITY_OVER_DECADES_SQL),
    ("magnitude_method_comparison", RP.magnitude_method_comparison,
     S.MAGNITUDE_METHOD_COMPARISON_SQL),
    ("century_extreme_earthquakes", RP.century_extreme_earthquakes,
     S.CENTURY_EXTREME_EARTHQUAKES_SQL),
    ("aftershock_evolution", lambda q: AF.aftershock_evolution(AF.aftershock_pairs(q)),
     S.AFTERSHOCK_EVOLUTION_SQL),
]


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    q = Q.quakes(spark, f"{data_dir}/sf0.01").cache()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("quakes", q.toPandas())
    yield q, con
    q.unpersist()


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else round(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(prepared, name, report, sql):
    q, con = prepared
    got = report(q)
    expect = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == got.columns
    assert canon(got.collect()) == canon(expect)
    assert len(expect) > 0
