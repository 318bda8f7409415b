"""Plate-border reports: shared borders, nearest border per event, peak year.

Border matching follows the stored pair order: a border row is a candidate for
an event when its ``plate`` is the event's plate, never through
``neighbor_plate`` (``symmetric=True`` matches either side). So an event on a
plate whose name sorts after all its neighbours' has no candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators import borders as B
from seisflow.plans.reports import earthquakes


def shared_borders(parts: DataFrame) -> DataFrame:
    """Touching record pairs with the planar length of their common line work."""
    return parts.select("plate", "neighbor_plate", "border_length_deg")


def shared_border_segments(parts: DataFrame) -> DataFrame:
    """Common segments and isolated common points, one row each."""
    segs = parts.select("plate", "neighbor_plate", F.explode("segments").alias("s")) \
        .select("plate", "neighbor_plate", "s.x1", "s.y1", "s.x2", "s.y2")
    pts = parts.select("plate", "neighbor_plate", F.explode("points").alias("p")) \
        .select("plate", "neighbor_plate", F.col("p.x").alias("x1"), F.col("p.y").alias("y1"),
                F.col("p.x").alias("x2"), F.col("p.y").alias("y2"))
    return segs.unionByName(pts)


def _with_point(quakes: DataFrame) -> DataFrame:
    return quakes.withColumn("_px", F.col("longitude").cast("double")) \
                 .withColumn("_py", F.col("latitude").cast("double"))


def nearest_border(quakes: DataFrame, parts: DataFrame, symmetric: bool = False) -> DataFrame:
    """Per event id, the nearest border of its plate over all rows of that id.

    Distances are compared rounded to 1e-6 km, ties by plate then neighbour;
    the reported distance is unrounded. Ids without a candidate are absent.
    """
    located = _with_point(quakes).filter(F.col("plate_name").isNotNull() &
                                         F.col("_py").isNotNull() & F.col("_px").isNotNull())
    best = B.nearest_border(located, B.border_line_work(parts), "_px", "_py",
                            symmetric=symmetric)
    return (best.filter(F.col("best").isNotNull())
            .groupBy("id").agg(F.min("best").alias("b"))
            .select("id", "b.plate", "b.neighbor_plate", "b.distance_km"))


def _peak_input(quakes: DataFrame) -> DataFrame:
    return (earthquakes(quakes)
            .filter(F.col("plate_name").isNotNull() & (F.col("magnitude") >= 0.1))
            .withColumn("year", F.year("time")))


def peak_year(quakes: DataFrame, min_magnitude_exclusive: float = 7.0) -> DataFrame:
    """The year with most located earthquakes above the magnitude, earliest on ties
    (a NULL year ranks after all years). No row when none qualifies."""
    return (earthquakes(quakes)
            .filter(F.col("plate_name").isNotNull() &
                    (F.col("magnitude") > min_magnitude_exclusive))
            .groupBy(F.year("time").alias("year"))
            .agg(F.count(F.lit(1)).alias("total_occurrences"))
            .orderBy(F.desc("total_occurrences"), F.asc_nulls_last("year"))
            .limit(1))


def border_activity(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Count ids per (year, plate, neighbour): each id of a year goes to its
    nearest border over all its rows of that year."""
    best = B.nearest_border(_with_point(rows).filter(F.col("_px").isNotNull() &
                                                      F.col("_py").isNotNull()),
                            B.border_line_work(parts), "_px", "_py")
    per_id = (best.filter(F.col("best").isNotNull())
              .groupBy("year", "id").agg(F.min("best").alias("b")))
    return (per_id.groupBy("year", F.col("b.plate").alias("plate"),
                           F.col("b.neighbor_plate").alias("neighbor_plate"))
            .agg(F.count(F.lit(1)).alias("total_occurrences")))


def peak_plate_borders(quakes: DataFrame, parts: DataFrame) -> DataFrame:
    """The peak year's earthquakes (all magnitudes >= 0.1) counted by nearest border.

    The peak year is joined as a one-row table (a broadcast semi join), so the
    whole computation stays lazy and distributed; a NULL peak year matches nothing.
    """
    rows = _peak_input(quakes)
    peak = (rows.filter(F.col("magnitude") > 7).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("year")).limit(1).select("year"))
    in_peak = rows.join(F.broadcast(peak), "year", "left_semi")
    return (border_activity(in_peak, parts)
            .select(F.col("year").cast("int"), "plate", "neighbor_plate", "total_occurrences")
            .orderBy(F.desc("total_occurrences"), "plate", "neighbor_plate"))


def top_peak_borders(peak_borders: DataFrame, k: int = 5) -> DataFrame:
    """The k most active borders of the peak year (ties: plate, then neighbour)."""
    return peak_borders.orderBy(F.desc("total_occurrences"), "plate", "neighbor_plate").limit(k)


def yearly_border_activity(quakes: DataFrame, parts: DataFrame) -> DataFrame:
    """Border activity for every year (NULL year included)."""
    return (border_activity(_peak_input(quakes), parts)
            .select(F.col("year").cast("int"), "plate", "neighbor_plate", "total_occurrences")
            .orderBy(F.asc_nulls_first("year"), F.desc("total_occurrences"), "plate",
                     "neighbor_plate"))


def plate_border_summary(parts: DataFrame) -> DataFrame:
    """Per plate: how many plates it touches, how many of those share line work
    (not just a corner), and the total shared border length in degrees.

    Each stored pair counts for both of its plates. Plates with several outline
    records sum over their records; a neighbour is counted once per name.
    """
    sides = parts.select(F.col("plate").alias("plate_name"),
                         F.col("neighbor_plate").alias("neighbor"), "border_length_deg") \
        .unionByName(parts.select(F.col("neighbor_plate").alias("plate_name"),
                                  F.col("plate").alias("neighbor"), "border_length_deg"))
    return (sides.groupBy("plate_name")
            .agg(F.count_distinct("neighbor").alias("neighbors"),
                 F.count_distinct(F.when(F.col("border_length_deg") > 0, F.col("neighbor")))
                 .alias("edge_neighbors"),
                 F.sum("border_length_deg").alias("total_border_length_deg"))
            .orderBy(F.desc("total_border_length_deg"), "plate_name"))
