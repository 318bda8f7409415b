"""Batch reports over the prepared event table (``quakes``).

Each report is a function from DataFrames to a DataFrame, sorted as published.
Only ``type = 'earthquake'`` rows (exact text) feed the earthquake reports;
every row counts, so repeated rows and the per-plate rows of border events
each count once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.operators import relational as R

EXPLOSION_TYPES = ["sonic_boom", "quarry blast", "nuclear explosion", "explosion"]


def earthquakes(quakes: DataFrame, kind: str = "earthquake") -> DataFrame:
    return quakes.filter(F.col("type") == F.lit(kind))


def plate_statistics(quakes: DataFrame) -> DataFrame:
    """Per plate: count, mean and largest magnitude and depth, great quakes (>= 7)."""
    return (earthquakes(quakes).filter(F.col("plate_name").isNotNull())
            .groupBy("plate_name")
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 F.avg("magnitude").alias("average_magnitude"),
                 F.max("magnitude").alias("max_magnitude"),
                 F.count_if(F.col("magnitude") >= 7).alias("total_above_7"),
                 F.avg("depth").alias("average_depth"),
                 F.max("depth").alias("max_depth"))
            .orderBy(F.desc("total_occurrences"), F.asc("plate_name")))


def yearly_explosion_counts(quakes: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Rows per UTC year and type for man-made and acoustic event types."""
    types = EXPLOSION_TYPES if types is None else types
    return (quakes.filter(F.col("type").isin(types))
            .groupBy(F.year("time").alias("year"), "type")
            .agg(F.count(F.lit(1)).alias("total_occurrences"))
            .orderBy(F.asc_nulls_first("year"), "type"))


def decade_magnitude_distribution(quakes: DataFrame) -> DataFrame:
    """Magnitude >= 5 histogram per decade in one-unit bands."""
    m = F.col("magnitude")
    return (earthquakes(quakes).filter(m >= 5)
            .groupBy(C.decade_of("time").alias("decade"))
            .agg(*R.band_counts(m, [5, 6, 7, 8, 9], ["mag_5", "mag_6", "mag_7", "mag_8",
                                                       "mag_9_plus"]))
            .orderBy(F.desc_nulls_last("decade")))


def century_extreme_earthquakes(quakes: DataFrame) -> DataFrame:
    """The deepest and the strongest earthquake per century, with plate and place.

    Ties go to the smaller id, then the smaller plate (NULL last). The NULL
    century gives two half-filled rows, as a full outer join on a NULL key does.
    """
    q = earthquakes(quakes).withColumn("century", C.century_of("time"))
    best = R.extreme_rows(q, "century", ["depth", "magnitude"],
                          [F.col("id"), F.col("plate_name").isNull(), F.col("plate_name")], ["plate_name", "place"])
    depth, magnitude = F.col("depth"), F.col("magnitude")
    halves = F.array(F.struct(depth, F.nullif(magnitude, magnitude).alias("magnitude")),
                     F.struct(F.nullif(depth, depth).alias("depth"), magnitude))
    rows = F.when(F.col("century").isNull(), halves).otherwise(F.array(F.struct(depth, magnitude)))
    return (best.select("century", F.inline(rows)).select(
        "century", F.col("depth.depth").alias("maximum_depth"), F.col("depth.plate_name").alias("plate_max_depth"),
        F.col("depth.place").alias("place_max_depth"), F.col("magnitude.magnitude").alias("maximum_magnitude"),
        F.col("magnitude.plate_name").alias("plate_max_magnitude"), F.col("magnitude.place").alias("place_max_magnitude"))
        .orderBy(F.asc_nulls_first("century"), F.asc_nulls_first("maximum_depth")))


def seasonal_plate_activity(quakes: DataFrame) -> DataFrame:
    """Count and mean magnitude per plate and season, seasons ranked per plate."""
    agg = (earthquakes(quakes)
           .groupBy("plate_name", C.season_of("time").alias("season"))
           .agg(F.count(F.lit(1)).alias("total_occurrences"),
                F.avg("magnitude").alias("average_magnitude")))
    return (R.rank_within(agg, ["plate_name"], "total_occurrences", True, "season_rank")
            .orderBy(F.asc_nulls_first("plate_name"), "season_rank", "season"))


def magnitude_distance_to_plate_boundary(quakes: DataFrame) -> DataFrame:
    """Distance to the plate boundary per magnitude category."""
    # The distance is read through a generator so the NULL filter below cannot
    # be rewritten into a second evaluation of the geometry that computes it.
    q = R.with_computed(earthquakes(quakes), {"_dist": F.col("distance_km")})
    return (q.drop("distance_km").withColumnRenamed("_dist", "distance_km")
            .filter(F.col("magnitude").isNotNull() & F.col("distance_km").isNotNull())
            .groupBy(C.band_label("magnitude", C.MAGNITUDE_CATEGORY_EDGES,
                                  C.MAGNITUDE_CATEGORY_LABELS,
                                  below=C.MAGNITUDE_CATEGORY_BELOW).alias("magnitude_category"))
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 F.avg("magnitude").alias("average_magnitude"),
                 F.avg("distance_km").alias("average_distance_km"),
                 F.stddev_samp("distance_km").alias("stddev_distance_km"))
            .orderBy(F.desc("magnitude_category")))


def plate_b_values(quakes: DataFrame) -> DataFrame:
    """Per plate: how earthquake numbers fall with magnitude (the Gutenberg-Richter b-value).

    Magnitudes count by the decimal number they are written as, rounded to one place. The
    catalogue is taken as complete from the most frequent magnitude on (ties: the larger).
    """
    step = F.round(F.col("magnitude").cast("string").cast("decimal(12,6)"), 1)
    counts = (earthquakes(quakes).filter(F.col("plate_name").isNotNull() & F.col("magnitude").isNotNull())
              .groupBy("plate_name", step.alias("step")).agg(F.count("*").alias("n")))
    plates = counts.groupBy("plate_name").agg(
        F.max(F.struct("n", "step")).getField("step").alias("complete"),
        F.collect_list(F.struct("step", "n")).alias("steps"))  # one for each tenth of magnitude
    above = F.filter("steps", lambda s: s["step"] >= F.col("complete"))
    total = F.aggregate(above, F.lit(0).cast("long"), lambda a, s: a + s["n"])
    weighed = F.aggregate(above, F.lit(0.0), lambda a, s: a + s["n"] * s["step"].cast("double"))
    complete = F.col("complete").cast("double")
    return plates.select("plate_name", complete.alias("completeness_magnitude"), total.alias("total_occurrences"),
                         (math.log10(math.e) / (weighed / total - (complete - 0.05))).alias("b_value"))


def stations_error_analysis(quakes: DataFrame) -> DataFrame:
    """Mean magnitude and depth error per station-count band (stations > 0)."""
    return (earthquakes(quakes).filter(F.col("num_stations") > 0)
            .groupBy(C.band_label("num_stations", C.STATION_CATEGORY_EDGES,
                                  C.STATION_CATEGORY_LABELS).alias("station_category"))
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 F.avg("num_stations").alias("average_num_stations"),
                 F.avg("magnitude_error").alias("average_magnitude_error"),
                 F.avg("depth_error").alias("average_depth_error"))
            .orderBy("average_num_stations"))


def measurement_quality_over_decades(quakes: DataFrame) -> DataFrame:
    """Station count and three mean errors per decade."""
    return (earthquakes(quakes)
            .groupBy(C.decade_of("time").alias("decade"))
            .agg(F.count(F.lit(1)).alias("total_occurrences"),
                 F.avg("num_stations").alias("average_num_stations"),
                 F.avg("magnitude_error").alias("average_magnitude_error"),
                 F.avg("depth_error").alias("average_depth_error"),
                 F.avg("horizontal_error").alias("average_horizontal_error"))
            .orderBy(F.desc_nulls_last("decade")))


def magnitude_method_comparison(quakes: DataFrame) -> DataFrame:
    """Per magnitude range, the method with the lowest mean magnitude error
    among methods with enough events (the minimum depends on the range)."""
    rng = C.band_label("magnitude", C.MAGNITUDE_RANGE_EDGES, C.MAGNITUDE_RANGE_LABELS)
    groups = (earthquakes(quakes)
              .filter(F.col("magnitude_type").isNotNull() &
                      F.col("magnitude_error").isNotNull() & (F.col("magnitude") >= 0))
              .groupBy(rng.alias("magnitude_range"), "magnitude_type")
              .agg(F.count(F.lit(1)).alias("total_occurrences"),
                   F.avg("magnitude_error").alias("average_magnitude_error"),
                   F.stddev_samp("magnitude_error").alias("stddev_magnitude_error")))
    kept = groups.filter(R.min_support(F.col("total_occurrences"), F.col("magnitude_range"),
                                       C.MAGNITUDE_RANGE_LABELS, C.MAGNITUDE_RANGE_MIN_SUPPORT))
    best = R.top_row_per_group(kept, ["magnitude_range"],
                               [("average_magnitude_error", False), ("magnitude_type", False)])
    return best.orderBy("magnitude_range")


def view_aftershock_curve(aftershock_evolution: DataFrame, last_day: int = 6) -> DataFrame:
    """Dashboard series: the aftershock curve for days before ``last_day``."""
    return aftershock_evolution.filter(F.col("day_diff") < last_day).orderBy("day_diff")


def view_season_totals(seasonal: DataFrame) -> DataFrame:
    """Dashboard totals per season: summed counts, unweighted mean of plate means."""
    return (seasonal.groupBy("season")
            .agg(F.sum("total_occurrences").cast("bigint").alias("total_season_occurrences"),
                 F.avg("average_magnitude").alias("average_season_magnitude"))
            .orderBy(F.desc("total_season_occurrences"), "season"))


def view_explosion_series(yearly: DataFrame) -> DataFrame:
    """Dashboard series of yearly explosion counts by type."""
    return yearly.select("year", "type", "total_occurrences") \
        .orderBy(F.asc_nulls_first("year"), "type")
