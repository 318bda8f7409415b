"""Aftershock reports: great earthquakes paired with nearby events in calendar time.

A pair is a mainshock row M (magnitude >= 7) and any earthquake row E, M itself
included, with ``day(E) - day(M)`` in [-3, 7] UTC calendar days and at most
100 km apart on the sphere. Every row counts: repeated rows, versions and the
per-plate rows of border events each form their own pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.spacetime import space_time_pairs
from seisflow.plans.reports import earthquakes

MAINSHOCK_MAGNITUDE = 7.0


def aftershock_pairs(quakes: DataFrame, min_magnitude: float = MAINSHOCK_MAGNITUDE,
                     day_from: int = -3, day_to: int = 7, radius_km: float = 100.0) -> DataFrame:
    """Every (mainshock row, event row) pair with day offset and distance."""
    eq = earthquakes(quakes).select("id", "time", "latitude", "longitude", "magnitude",
                                    "plate_name")
    mains = eq.filter(F.col("magnitude") >= min_magnitude)
    p = space_time_pairs(mains, eq, day_from=day_from, day_to=day_to, radius_km=radius_km)
    return p.select(F.col("m_id").alias("mainshock_id"),
                    F.col("m_plate_name").alias("mainshock_plate"),
                    F.col("e_id").alias("event_id"), F.col("e_plate_name").alias("event_plate"),
                    F.col("e_magnitude").alias("event_magnitude"), "day_diff", "distance_km",
                    F.col("m_magnitude").alias("mainshock_magnitude"))


def aftershock_evolution(pairs: DataFrame) -> DataFrame:
    """Pairs per day offset."""
    return (pairs.groupBy("day_diff").agg(F.count(F.lit(1)).alias("total_occurrences"))
            .orderBy("day_diff"))


def aftershock_evolution_no_self(pairs: DataFrame) -> DataFrame:
    """Pairs per day offset, leaving out pairs whose two rows share an id."""
    return aftershock_evolution(pairs.filter(F.col("mainshock_id") != F.col("event_id")))


def aftershock_mean_magnitude(pairs: DataFrame) -> DataFrame:
    """Pairs per day offset with the mean magnitude of the paired events."""
    return (pairs.groupBy("day_diff")
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 F.avg("event_magnitude").alias("average_magnitude"))
            .orderBy("day_diff"))


def aftershocks_per_mainshock(pairs: DataFrame, quakes: DataFrame,
                              min_magnitude: float = MAINSHOCK_MAGNITUDE) -> DataFrame:
    """Distinct foreshock, same-day and aftershock ids per great earthquake.

    Pairs are first reduced to distinct (mainshock, event, phase) triples, so a
    sequence with many repeated rows never inflates the counts.
    """
    phase = (F.when(F.col("day_diff") < 0, F.lit("fore"))
             .when(F.col("day_diff") == 0, F.lit("same")).otherwise(F.lit("after")))
    others = (pairs.filter(F.col("event_id") != F.col("mainshock_id"))
              .select("mainshock_id", "event_id", phase.alias("phase")).distinct()
              .groupBy("mainshock_id")
              .agg(F.count_if(F.col("phase") == "fore").alias("foreshocks"),
                   F.count_if(F.col("phase") == "same").alias("same_day"),
                   F.count_if(F.col("phase") == "after").alias("aftershocks")))
    ids = pairs.select("mainshock_id").distinct()
    top = (earthquakes(quakes).filter(F.col("magnitude") >= min_magnitude)
           .groupBy(F.col("id").alias("mainshock_id"))
           .agg(F.max("magnitude").alias("max_magnitude")))
    return (ids.join(top, "mainshock_id", "left").join(others, "mainshock_id", "left")
            .select("mainshock_id", "max_magnitude",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("foreshocks", "same_day", "aftershocks")])
            .orderBy("mainshock_id"))
