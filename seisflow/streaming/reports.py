"""Minute-window tsunami reports.

Every report here is a plain DataFrame function over rows without late ones: those of a
stored topic, or those of the windows that a live stream has just closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.operators import borders as B
from seisflow.operators import polygons

WINDOW = "1 minute"
BORDER_LIMIT_KM = 100.0


def windowed(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
             size: str = WINDOW, time_col: str = "timestamp") -> DataFrame:
    """Tumbling-window aggregation with the window flattened to start and end."""
    out = (df.groupBy(F.window(time_col, size).alias("window"), *keys)
           .agg(*[c.alias(n) for n, c in aggs.items()]))
    return out.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *keys, *aggs)


def contained_plates(events: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each message with the plate strictly containing its point (stateless
    stream-static join against the broadcast strip index); NULL plate when on
    a border, outside every plate or without coordinates."""
    pts = events.withColumn("_px", F.col("longitude").cast("double")) \
                .withColumn("_py", F.col("latitude").cast("double"))
    return polygons.locate_points(pts, outlines, "_px", "_py", mode="contains") \
        .drop("_px", "_py")


def plate_intensity(contained: DataFrame) -> DataFrame:
    """Per window and plate: message count, largest and mean intensity."""
    return windowed(contained, ["plate_name"], {
        "tsunami_count": F.count("*"),
        "max_intensity": F.max("ts_intensity"),
        "avg_intensity": F.avg("ts_intensity")})


def region_damage(events: DataFrame) -> DataFrame:
    """Per window and region: counts and typical damage and house-loss labels."""
    coded = events.withColumn("_d", C.ordinal_encode("damage_total_description",
                                                     C.DAMAGE_LABELS)) \
                  .withColumn("_h", C.ordinal_encode("houses_total_description",
                                                     C.HOUSES_LABELS))
    agg = windowed(coded, ["region"], {
        "tsunami_count": F.count("*"),
        "damage_reports": F.count("_d"),
        "_dm": C.rounded_mean_code("_d"),
        "house_reports": F.count("_h"),
        "_hm": C.rounded_mean_code("_h")})
    return agg.select("window_start", "window_end", "region", "tsunami_count",
                      "damage_reports",
                      C.ordinal_decode("_dm", C.DAMAGE_LABELS).alias("avg_damage_severity"),
                      "house_reports",
                      C.ordinal_decode("_hm", C.HOUSES_LABELS).alias("avg_houses_severity"))


def country_causes(events: DataFrame) -> DataFrame:
    """Per window: messages by country and cause (exact text)."""
    return windowed(events, ["country", "cause"], {"source_count": F.count("*")})


def minute_counts(events: DataFrame) -> DataFrame:
    """Messages per window."""
    return windowed(events, [], {"message_count": F.count("*")})


def plate_history(contained_quake_caused: DataFrame, plate_stats: DataFrame) -> DataFrame:
    """Per window and plate, mean magnitude and depth beside the plate's history.

    The history (one row per plate) is joined after the aggregation, so the
    stream carries only the aggregated rows through the lookup.
    """
    agg = windowed(contained_quake_caused, ["plate_name"], {
        "count_1m": F.count("*"),
        "avg_mag_1m": F.avg("eq_magnitude"),
        "avg_depth_1m": F.avg("eq_depth")})
    hist = plate_stats.select(
        F.col("plate_name").alias("_hp"),
        F.col("total_occurrences").alias("hist_total"),
        F.col("average_magnitude").alias("hist_avg_mag"),
        F.col("max_magnitude").alias("hist_max_mag"),
        F.col("total_above_7").alias("hist_total_7_plus"),
        F.col("average_depth").alias("hist_avg_depth"),
        F.col("max_depth").alias("hist_max_depth"))
    return agg.join(F.broadcast(hist), agg["plate_name"] == hist["_hp"], "left").drop("_hp")


def nearest_border_within(contained: DataFrame, line_work: DataFrame,
                          limit_km: float = BORDER_LIMIT_KM) -> DataFrame:
    """Rows with a plate, each with its nearest border of that plate under the
    limit (ties by neighbour); rows without one drop out."""
    pts = (contained.filter(F.col("plate_name").isNotNull())
           .withColumn("_px", F.col("longitude").cast("double"))
           .withColumn("_py", F.col("latitude").cast("double")))
    best = B.nearest_border(pts, line_work, "_px", "_py")
    return (best.filter(F.col("best.distance_km") < limit_km)
            .withColumn("neighbor_plate", F.col("best.neighbor_plate"))
            .withColumn("distance_km", F.col("best.distance_km"))
            .drop("best", "_px", "_py"))


def border_hotspots(kept: DataFrame, peak_borders: DataFrame) -> DataFrame:
    """Per window and border: rows near it and their mean distance, beside the
    border's count in the historical peak year (NULL if it has none)."""
    agg = windowed(kept, ["plate_name", "neighbor_plate"], {
        "near_boundary_count_1m": F.count("*"),
        "avg_km_to_border_1m": F.avg("distance_km")})
    peak = peak_borders.select(F.col("plate").alias("_pp"), F.col("neighbor_plate").alias("_pn"),
                               F.col("total_occurrences").alias("total_earthquakes_peak_year"))
    j = agg.join(F.broadcast(peak), (agg["plate_name"] == peak["_pp"]) &
                 (agg["neighbor_plate"] == peak["_pn"]), "left")
    return j.select("window_start", "window_end", "plate_name", "neighbor_plate",
                    "total_earthquakes_peak_year", "near_boundary_count_1m",
                    "avg_km_to_border_1m")
