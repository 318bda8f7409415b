"""Named queries over a folder of raw tables.

Each function takes a session and a folder holding ``<table>.parquet`` files
(``quake_catalog``, ``plate_shapes``, ``tsunami_catalog``, ``tsunami_messages``)
and returns a DataFrame. Raw tables hold text exactly as downloaded; every
query derives what it needs from them with Spark, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators import borders as B
from seisflow.operators import polygons
from seisflow.plans import aftershocks as AF
from seisflow.plans import borders as PB
from seisflow.plans import declustering as DC
from seisflow.plans import jobs as JB
from seisflow.plans import prepare as PR
from seisflow.plans import reports as RP
from seisflow.plans import sources as SO
from seisflow.session import fresh_folder, use_utc
from seisflow.sources import messages as MS
from seisflow.streaming import archive as AR
from seisflow.streaming import stored as ST


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def outlines(spark: SparkSession, root: str) -> DataFrame:
    return polygons.parse_outlines(raw_table(spark, root, "plate_shapes"))


def quakes(spark: SparkSession, root: str) -> DataFrame:
    return PR.quakes_from_raw(raw_table(spark, root, "quake_catalog"),
                              raw_table(spark, root, "plate_shapes"))


def border_parts(spark: SparkSession, root: str) -> DataFrame:
    return B.shared_border_parts(outlines(spark, root))


def topic(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return MS.read_stored_topic(spark, f"{root.rstrip('/')}/tsunami_messages.parquet")


# Preparation ---------------------------------------------------------------

def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    return PR.clean_catalog(raw_table(spark, root, "quake_catalog"), with_point=False)


def load_plate_outlines(spark: SparkSession, root: str) -> DataFrame:
    return PR.load_plate_outlines(raw_table(spark, root, "plate_shapes"))


def plate_boundary_edges(spark: SparkSession, root: str) -> DataFrame:
    return PR.plate_boundary_edges(raw_table(spark, root, "plate_shapes"))


def located_quakes(spark: SparkSession, root: str) -> DataFrame:
    return quakes(spark, root)


def shared_borders(spark: SparkSession, root: str) -> DataFrame:
    return PB.shared_borders(border_parts(spark, root))


def shared_border_segments(spark: SparkSession, root: str) -> DataFrame:
    return PB.shared_border_segments(border_parts(spark, root))


def plate_border_summary(spark: SparkSession, root: str) -> DataFrame:
    return PB.plate_border_summary(border_parts(spark, root))


# Batch reports -------------------------------------------------------------

def plate_statistics(spark: SparkSession, root: str) -> DataFrame:
    return RP.plate_statistics(quakes(spark, root))


def yearly_explosion_counts(spark: SparkSession, root: str) -> DataFrame:
    return RP.yearly_explosion_counts(quakes(spark, root))


def decade_magnitude_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RP.decade_magnitude_distribution(quakes(spark, root))


def century_extreme_earthquakes(spark: SparkSession, root: str) -> DataFrame:
    return RP.century_extreme_earthquakes(quakes(spark, root))


def seasonal_plate_activity(spark: SparkSession, root: str) -> DataFrame:
    return RP.seasonal_plate_activity(quakes(spark, root))


def magnitude_distance_to_plate_boundary(spark: SparkSession, root: str) -> DataFrame:
    return RP.magnitude_distance_to_plate_boundary(quakes(spark, root))


def plate_b_values(spark: SparkSession, root: str) -> DataFrame:
    return RP.plate_b_values(quakes(spark, root))


def stations_error_analysis(spark: SparkSession, root: str) -> DataFrame:
    return RP.stations_error_analysis(quakes(spark, root))


def measurement_quality_over_decades(spark: SparkSession, root: str) -> DataFrame:
    return RP.measurement_quality_over_decades(quakes(spark, root))


def magnitude_method_comparison(spark: SparkSession, root: str) -> DataFrame:
    return RP.magnitude_method_comparison(quakes(spark, root))


def peak_plate_borders(spark: SparkSession, root: str) -> DataFrame:
    return PB.peak_plate_borders(quakes(spark, root), border_parts(spark, root))


def peak_year(spark: SparkSession, root: str) -> DataFrame:
    return PB.peak_year(quakes(spark, root))


def top_peak_borders(spark: SparkSession, root: str) -> DataFrame:
    return PB.top_peak_borders(peak_plate_borders(spark, root))


def yearly_border_activity(spark: SparkSession, root: str) -> DataFrame:
    return PB.yearly_border_activity(quakes(spark, root), border_parts(spark, root))


def nearest_border(spark: SparkSession, root: str) -> DataFrame:
    return PB.nearest_border(quakes(spark, root), border_parts(spark, root))


def nearest_border_symmetric(spark: SparkSession, root: str) -> DataFrame:
    return PB.nearest_border(quakes(spark, root), border_parts(spark, root), symmetric=True)


def aftershock_pairs(spark: SparkSession, root: str) -> DataFrame:
    return AF.aftershock_pairs(quakes(spark, root)).drop("mainshock_magnitude")


def aftershock_evolution(spark: SparkSession, root: str) -> DataFrame:
    return AF.aftershock_evolution(AF.aftershock_pairs(quakes(spark, root)))


def aftershock_evolution_no_self(spark: SparkSession, root: str) -> DataFrame:
    return AF.aftershock_evolution_no_self(AF.aftershock_pairs(quakes(spark, root)))


def aftershock_mean_magnitude(spark: SparkSession, root: str) -> DataFrame:
    return AF.aftershock_mean_magnitude(AF.aftershock_pairs(quakes(spark, root)))


def aftershocks_per_mainshock(spark: SparkSession, root: str) -> DataFrame:
    q = quakes(spark, root)
    return AF.aftershocks_per_mainshock(AF.aftershock_pairs(q), q)


def view_aftershock_curve(spark: SparkSession, root: str) -> DataFrame:
    return RP.view_aftershock_curve(aftershock_evolution(spark, root))


def view_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return RP.view_season_totals(seasonal_plate_activity(spark, root))


def view_explosion_series(spark: SparkSession, root: str) -> DataFrame:
    return RP.view_explosion_series(yearly_explosion_counts(spark, root))


# Tsunami topic, evaluated over the stored records ---------------------------

def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    return ST.parsed(topic(spark, root)).drop("partition", "offset", "_file", "_pos",
                                              "location_geometry")


def tsunami_plate_contained(spark: SparkSession, root: str) -> DataFrame:
    return ST.contained(topic(spark, root), outlines(spark, root)) \
        .select("partition", "offset", "id", "plate_name")


def tsunami_plate_intensity(spark: SparkSession, root: str) -> DataFrame:
    return ST.plate_intensity(topic(spark, root), outlines(spark, root))


def tsunami_plate_intensity_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the intensity report without late rows and replace its windows where they are stored."""
    folder, plates = fresh_folder(spark, "plate-intensity"), outlines(spark, root)
    for run, all_rows in enumerate((False, True)):
        ST.store_windows(ST.plate_intensity(topic(spark, root), plates, keep_late=all_rows), folder, run)
    return ST.stored_windows(spark, folder)


def tsunami_region_damage(spark: SparkSession, root: str) -> DataFrame:
    return ST.region_damage(topic(spark, root))


def tsunami_country_causes(spark: SparkSession, root: str) -> DataFrame:
    return ST.country_causes(topic(spark, root))


def tsunami_monitor_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far event time had moved past each window's end when its report was emitted."""
    plates = outlines(spark, root)
    return ST.monitor_lag(topic(spark, root), plates, B.border_line_work(B.shared_border_parts(plates)))


def topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store the topic's records in an archive and a quarantine, and report on the offsets."""
    use_utc(spark)
    folder = fresh_folder(spark, "topic")
    # A stream reads a single file only by a pattern.
    records = MS.read_topic_stream(spark, fmt="parquet", path=f"{root.rstrip('/')}/tsunami_messages[.]parquet")
    AR.start_archive(records, f"{folder}/records", f"{folder}/checkpoint").awaitTermination()
    return AR.offset_report(spark, f"{folder}/records")


def tsunami_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    return ST.minute_counts(topic(spark, root))


def tsunami_plate_history(spark: SparkSession, root: str) -> DataFrame:
    return ST.plate_history(topic(spark, root), outlines(spark, root),
                            plate_statistics(spark, root))


def tsunami_border_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return ST.border_hotspots(topic(spark, root), outlines(spark, root),
                              B.border_line_work(border_parts(spark, root)),
                              peak_plate_borders(spark, root))


def tsunami_border_within(spark: SparkSession, root: str) -> DataFrame:
    rows = ST.contained(topic(spark, root), outlines(spark, root)) \
        .filter(F.col("plate_name").isNotNull()) \
        .withColumn("_px", F.col("longitude").cast("double")) \
        .withColumn("_py", F.col("latitude").cast("double"))
    near = B.borders_within(rows, B.border_line_work(border_parts(spark, root)), "_px", "_py",
                            limit_km=100.0)
    return near.select("partition", "offset", "id", "plate_name", "neighbor_plate",
                       "distance_km")


def stream_late_messages(spark: SparkSession, root: str) -> DataFrame:
    return ST.late_messages(topic(spark, root))


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return ST.dedup_first(topic(spark, root))


def tsunami_intensity_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ST.top_groups(ST.plate_intensity(topic(spark, root), outlines(spark, root), keep_late=True), "tsunami_count",
                         ["plate_name"])


def tsunami_cause_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ST.top_groups(ST.country_causes(topic(spark, root), keep_late=True), "source_count",
                         ["country", "cause"])


def tsunami_top_cause_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ST.top_cause_by_country(topic(spark, root))


# Jobs ------------------------------------------------------------------------

def job_reports(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the tables from the raw ones, then publish the eleven reports."""
    out = fresh_folder(spark, "reports")
    paths = JB.prepare_tables(spark, raw_table(spark, root, "quake_catalog"),
                              raw_table(spark, root, "plate_shapes"), f"{out}/prepared")
    return JB.job_reports(spark, paths["quakes"], paths["shared_borders"],
                          JB.parquet_writer(f"{out}/published"),
                          lambda t: spark.read.parquet(f"{out}/published/{t}"))


def export_plate_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Write the outlines as plate_name,wkt CSV and return the file read back."""
    out = fresh_folder(spark, "outlines-wkt")
    JB.export_plate_wkt(raw_table(spark, root, "plate_shapes"), out)
    from seisflow.sources.files import read_csv_text
    return read_csv_text(spark, out)
