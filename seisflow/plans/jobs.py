"""End-to-end batch jobs: prepare the tables, publish the reports, export outlines.

Every job writes its tables (replacing earlier output) and continues from what
it wrote, so later steps read a short plan from storage instead of recomputing
the whole lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from seisflow.operators import borders as B
from seisflow.operators import polygons
from seisflow.plans import aftershocks as AF
from seisflow.plans import borders as PB
from seisflow.plans import prepare as PR
from seisflow.plans import reports as RP
from seisflow.session import use_utc
from seisflow.sources import files

log = logging.getLogger(__name__)

#: Skipped outlines that the log names one by one.
LOGGED = 100

Writer = Callable[[DataFrame, str], None]


def prepare_tables(spark: SparkSession, raw_catalog: DataFrame, raw_plates: DataFrame,
                   out_dir: str) -> dict[str, str]:
    """Write ``quakes``, ``plates`` and ``shared_borders`` below ``out_dir``.

    Malformed outlines are reported in the log with their message and left out
    of the geometry; the job continues.
    """
    use_utc(spark)
    out_dir = out_dir.rstrip("/")
    outlines = polygons.parse_outlines(raw_plates).persist(StorageLevel.MEMORY_AND_DISK)
    invalid = outlines.filter(~F.col("valid")).select("plate_name", "error")
    for row in invalid.limit(LOGGED).collect():
        log.warning("plate outline %r skipped: %s", row["plate_name"], row["error"])
    if (more := invalid.count() - LOGGED) > 0:
        log.warning("%d more plate outlines skipped", more)
    paths = {name: f"{out_dir}/{name}" for name in ("quakes", "plates", "shared_borders")}
    quakes = PR.locate_events(PR.clean_catalog(raw_catalog, with_point=True), outlines)
    files.write_parquet(quakes.select(*PR.CLEAN_COLUMNS, "location_geometry", "plate_name",
                                      "distance_km"), paths["quakes"])
    area = polygons.even_odd_area(outlines)
    plates = (polygons.with_edges(outlines).join(area, "rec_id", "left")
              .select("rec_id", "plate_name", "valid", "parts", "holes", "area_deg2",
                      F.col("rings").alias("geometry"), F.col("edges").alias("boundary_geometry")))
    files.write_parquet(plates, paths["plates"])
    files.write_parquet(B.shared_border_parts(outlines).drop("rec_a", "rec_b"),
                        paths["shared_borders"])
    outlines.unpersist()
    return paths


def read_prepared_outlines(spark: SparkSession, plates_path: str) -> DataFrame:
    """The written plates table in the outline form the spatial operators use."""
    return spark.read.parquet(plates_path).select(
        "rec_id", "plate_name", "valid", "parts", "holes", F.col("geometry").alias("rings"),
        F.lit(None).cast("string").alias("error"))


def job_prepare(spark: SparkSession, catalog_csv: str, plates_csv: str,
                out_dir: str) -> DataFrame:
    """Raw CSV downloads to prepared tables; returns the written ``quakes``."""
    paths = prepare_tables(spark, files.read_csv_text(spark, catalog_csv),
                           files.read_csv_text(spark, plates_csv), out_dir)
    return spark.read.parquet(paths["quakes"]).drop("location_geometry")


# Published report tables, in publishing order.
REPORT_NAMES = [
    "plate_statistics", "yearly_explosion_counts", "decade_magnitude_distribution",
    "century_extreme_earthquakes", "seasonal_plate_activity",
    "magnitude_distance_to_plate_boundary", "stations_error_analysis",
    "measurement_quality_over_decades", "magnitude_method_comparison",
    "peak_plate_borders", "aftershock_evolution",
]


def report_frames(quakes: DataFrame, border_parts: DataFrame) -> dict[str, DataFrame]:
    return {
        "plate_statistics": RP.plate_statistics(quakes),
        "yearly_explosion_counts": RP.yearly_explosion_counts(quakes),
        "decade_magnitude_distribution": RP.decade_magnitude_distribution(quakes),
        "century_extreme_earthquakes": RP.century_extreme_earthquakes(quakes),
        "seasonal_plate_activity": RP.seasonal_plate_activity(quakes),
        "magnitude_distance_to_plate_boundary": RP.magnitude_distance_to_plate_boundary(quakes),
        "stations_error_analysis": RP.stations_error_analysis(quakes),
        "measurement_quality_over_decades": RP.measurement_quality_over_decades(quakes),
        "magnitude_method_comparison": RP.magnitude_method_comparison(quakes),
        "peak_plate_borders": PB.peak_plate_borders(quakes, border_parts),
        "aftershock_evolution": AF.aftershock_evolution(AF.aftershock_pairs(quakes)),
    }


def report_table_name(i: int, name: str) -> str:
    return f"query_{i}_{name}"


def parquet_writer(out_dir: str) -> Writer:
    def write(df: DataFrame, table: str) -> None:
        files.write_parquet(df, f"{out_dir.rstrip('/')}/{table}")
    return write


def jdbc_writer(url: str, properties: dict[str, str]) -> Writer:
    def write(df: DataFrame, table: str) -> None:
        files.write_jdbc(df, url, table, properties)
    return write


def job_reports(spark: SparkSession, quakes_path: str, borders_path: str, write: Writer,
                read_back: Callable[[str], DataFrame]) -> DataFrame:
    """Compute the eleven reports from the prepared tables and publish each one.

    The events are not cached: each report reads only the columns and rows it
    needs from the Parquet table (pruned and pushed down at the scan), which
    stays cheap however large the table grows. The border table is small and is
    kept. Returns one row per published table with the row count read back
    from the sink.
    """
    use_utc(spark)
    quakes = spark.read.parquet(quakes_path)
    parts = spark.read.parquet(borders_path).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []
    try:
        for i, (name, df) in enumerate(report_frames(quakes, parts).items()):
            table = report_table_name(i, name)
            write(df, table)
            counts.append((table, read_back(table).count()))
    finally:
        parts.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def outline_wkt(outlines: DataFrame) -> DataFrame:
    """Valid outline records back to WKT text (POLYGON for one part, else
    MULTIPOLYGON), rings closed and repeated vertices removed, order kept."""
    def ring_text(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, lambda v: F.concat(
            v["x"].cast("string"), F.lit(" "), v["y"].cast("string"))), ", "), F.lit(")"))

    def poly_text(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    rings = F.col("rings")
    wkt = F.when(F.size(rings) == 1, F.concat(F.lit("POLYGON "), poly_text(F.get(rings, 0)))) \
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("),
                            F.array_join(F.transform(rings, poly_text), ", "), F.lit(")")))
    return outlines.filter("valid").select("plate_name", wkt.alias("wkt"))


def export_plate_wkt(raw_plates: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write the outline table as ``plate_name,wkt`` CSV (if a path is given)."""
    out = outline_wkt(polygons.parse_outlines(raw_plates))
    if out_path:
        files.write_csv_text(out, out_path)
    return out
