"""Queries from the raw tables against reference SQL run by DuckDB on the same
parquet files (cleaning, outline parsing and location re-done in SQL)."""

import datetime as dt
import math

import duckdb
import pytest

from seisflow import queries as Q
from seisflow.plans.reference_sql import RAW_TABLE_SQL

TABLES = ["quake_catalog", "plate_shapes", "tsunami_messages"]


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return c


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else round(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", sorted(RAW_TABLE_SQL))
def test_query_matches_raw_reference(spark, data_dir, con, name):
    got = getattr(Q, name)(spark, f"{data_dir}/sf0.01")
    expect = con.execute(RAW_TABLE_SQL[name]).fetchall()
    assert [d[0] for d in con.description] == got.columns
    assert canon(got.collect()) == canon(expect)
