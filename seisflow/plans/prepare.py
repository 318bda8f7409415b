"""Preparation: raw catalogue and outline text to located events, plates and borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.functions import geo
from seisflow.operators import polygons
from seisflow.operators.relational import spread

# The thirteen clean catalogue columns, in output order.
CLEAN_COLUMNS = [
    "id", "time", "latitude", "longitude", "depth", "magnitude", "magnitude_type",
    "num_stations", "type", "horizontal_error", "depth_error", "magnitude_error", "place",
]


def clean_catalog(raw: DataFrame, with_point: bool = True,
                  carry: list[str] | None = None) -> DataFrame:
    """Keep, rename and type the catalogue columns the reports use.

    No row is dropped or merged. Numbers are read leniently (bad text is NULL),
    ``num_stations`` keeps the integer part, ``time`` is parsed as ISO 8601 in
    UTC. With ``with_point`` a ``location_geometry`` point is added, NULL when a
    coordinate is missing; ``carry`` lists extra columns passed through.
    """
    out = spread(raw).select(
        F.col("id"),
        C.parse_time("time").alias("time"),
        C.lenient_float("latitude").alias("latitude"),
        C.lenient_float("longitude").alias("longitude"),
        C.lenient_float("depth").alias("depth"),
        C.lenient_float("mag").alias("magnitude"),
        F.col("magType").alias("magnitude_type"),
        C.lenient_int("nst").alias("num_stations"),
        F.col("type"),
        C.lenient_float("horizontalError").alias("horizontal_error"),
        C.lenient_float("depthError").alias("depth_error"),
        C.lenient_float("magError").alias("magnitude_error"),
        F.col("place"),
        *(carry or []),
    )
    if with_point:
        out = out.withColumn("location_geometry", geo.point(F.col("longitude"), F.col("latitude")))
    return out


def load_plate_outlines(raw_plates: DataFrame) -> DataFrame:
    """Parsed outlines with their even-odd area; invalid records carry an error."""
    parsed = polygons.parse_outlines(raw_plates)
    area = polygons.even_odd_area(parsed)
    return (parsed.join(area, "rec_id", "left")
            .select("plate_name", "valid", "parts", "holes",
                    F.when(F.col("valid"), F.coalesce("area_deg2", F.lit(0.0)))
                    .alias("area_deg2"), "error"))


def plate_boundary_edges(raw_plates: DataFrame) -> DataFrame:
    """Every boundary edge of every valid outline, one segment per row."""
    return polygons.boundary_edges(polygons.parse_outlines(raw_plates)).drop("rec_id")


def locate_events(clean: DataFrame, outlines: DataFrame) -> DataFrame:
    """Events with their covering plate and distance to that plate's boundary.

    One row per event and covering record (boundary included); an event with no
    point or outside every plate keeps one row with NULL plate and distance.
    """
    pts = clean.withColumn("_px", F.col("longitude").cast("double")) \
               .withColumn("_py", F.col("latitude").cast("double"))
    located = polygons.locate_points(pts, outlines, "_px", "_py", mode="covers",
                                     keep_rec_id=True)
    dist = polygons.boundary_distance(located, outlines, "_px", "_py")
    return dist.drop("_px", "_py", "rec_id")


def quakes_from_raw(raw_catalog: DataFrame, raw_plates: DataFrame,
                    with_point: bool = False) -> DataFrame:
    """The prepared event table: clean columns, plate_name, distance_km."""
    outlines = polygons.parse_outlines(raw_plates)
    q = locate_events(clean_catalog(raw_catalog, with_point=True), outlines)
    cols = CLEAN_COLUMNS + (["location_geometry"] if with_point else []) + \
        ["plate_name", "distance_km"]
    return q.select(*cols)
