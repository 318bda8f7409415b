"""Link tsunamis to the earthquakes that caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.operators.spacetime import space_time_pairs
from seisflow.plans.reports import earthquakes


def tsunami_source_quakes(tsunamis: DataFrame, catalog: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """For each earthquake-caused tsunami of a download, the strongest earthquake near it in time.

    ``catalog`` has one row per event. Dates of tsunamis are local, so an earthquake may lie a
    day off; ties go to the smallest id. Without a full date, a place or such an earthquake
    the other columns are NULL.
    """
    year = C.lenient_int("YEAR")
    date = F.concat(F.lpad(F.when(year.between(1, 9999), year).cast("string"), 4, "0"), F.lit("-"),
                    C.lenient_int("MONTH"), F.lit("-"), C.lenient_int("DAY")).try_cast("date")
    caused = tsunamis.filter(F.col("CAUSE") == "Earthquake").select(
        F.col("ID").alias("id"), C.lenient_float("LATITUDE").alias("latitude"), C.lenient_float("LONGITUDE").alias("longitude"),
        date.cast("timestamp").alias("time"))
    quakes = earthquakes(catalog).filter(F.col("magnitude").isNotNull()).select(
        "id", "time", "latitude", "longitude", "magnitude")
    near = space_time_pairs(caused, quakes, day_from=-1, day_to=1, radius_km=radius_km)
    source = near.groupBy("m_id").agg(F.min(F.struct(
        (-F.col("e_magnitude")).alias("less"), "e_id", "distance_km", "day_diff")).alias("best"))
    return caused.join(source, F.col("id") == F.col("m_id"), "left").select(
        F.col("id").alias("tsunami_id"), F.col("best.e_id").alias("quake_id"), (-F.col("best.less")).alias("magnitude"),
        "best.distance_km", "best.day_diff")
