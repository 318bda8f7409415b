"""The minute-window reports computed in batch over a stored topic.

They apply the stream's own rule record by record in arrival order: the
watermark before a record is the largest earlier event time minus 10 s, and a
record whose window has ended by then is late. This gives exactly what a
record-at-a-time consumer emits, and serves to audit or backfill the live
reports. Arrival order is the stored order (``_file``, ``_pos``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.operators import eventtime as ET
from seisflow.streaming import reports as RP
from seisflow.streaming.parse import parse_messages

ORDER = ("_file", "_pos")
ENVELOPE_KEEP = ["partition", "offset", "_file", "_pos"]


def parsed(topic: DataFrame) -> DataFrame:
    """Parsed events carrying partition, offset and arrival order."""
    return parse_messages(topic, keep=ENVELOPE_KEEP)


def on_time(df: DataFrame) -> DataFrame:
    """Drop the records a watermarked window aggregation would drop."""
    return ET.drop_late(df, "timestamp", *ORDER)


def late_messages(topic: DataFrame) -> DataFrame:
    """Every record that arrived after its window closed, with the watermark it met."""
    flagged = ET.with_watermark_flags(topic.select("partition", "offset", "timestamp", *ORDER),
                                      "timestamp", *ORDER)
    return (flagged.filter("late")
            .select("partition", "offset", "timestamp",
                    F.col("window.start").alias("window_start"), "watermark")
            .orderBy("partition", "offset"))


def contained(topic: DataFrame, outlines: DataFrame) -> DataFrame:
    """Parsed events with the plate strictly containing each point."""
    return RP.contained_plates(parsed(topic), outlines)


def plate_intensity(topic: DataFrame, outlines: DataFrame, keep_late: bool = False) -> DataFrame:
    # Lateness is decided on the messages before locating them: the rows of one
    # message share its time, so they are late together, and the location then
    # runs once, on the on-time messages only.
    events = parsed(topic)
    return RP.plate_intensity(RP.contained_plates(events if keep_late else on_time(events),
                                                  outlines))


def store_windows(report: DataFrame, folder: str, run: int) -> None:
    """Add a report's windows to its stored table; those of a later ``run`` replace earlier ones."""
    report.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(folder)


def stored_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report: each window's rows as its latest run has them."""
    rows = spark.read.parquet(folder)
    latest = rows.groupBy("window_start").agg(F.max("run").alias("run"))
    return rows.join(latest, ["window_start", "run"]).select([c for c in rows.columns if c != "run"])


def region_damage(topic: DataFrame) -> DataFrame:
    return RP.region_damage(on_time(parsed(topic)))


def country_causes(topic: DataFrame, keep_late: bool = False) -> DataFrame:
    rows = parsed(topic)
    return RP.country_causes(rows if keep_late else on_time(rows))


def minute_counts(topic: DataFrame) -> DataFrame:
    rows = topic.select("timestamp", *ORDER)
    return RP.minute_counts(on_time(rows))


def plate_history(topic: DataFrame, outlines: DataFrame, plate_stats: DataFrame) -> DataFrame:
    # The cause filter and the lateness need no location, so both come first.
    rows = on_time(parsed(topic).filter(F.col("cause") == F.lit("Earthquake")))
    return RP.plate_history(RP.contained_plates(rows, outlines), plate_stats)


def border_hotspot_rows(topic: DataFrame, outlines: DataFrame, line_work: DataFrame) -> DataFrame:
    """Rows near a border of their plate, first per id (NULL ids as one) in arrival order."""
    near = RP.nearest_border_within(contained(topic, outlines), line_work)
    return ET.first_per_key(near, "id", *ORDER, tiebreak=["plate_name"])


def border_hotspots(topic: DataFrame, outlines: DataFrame, line_work: DataFrame,
                    peak_borders: DataFrame) -> DataFrame:
    kept = border_hotspot_rows(topic, outlines, line_work)
    return RP.border_hotspots(on_time(kept), peak_borders)


def emission_lag(rows: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """When each window with on-time rows was emitted: (window_start, window_end, emitted_at,
    delay_seconds).

    A window goes out at the first row, in order of arrival, at or after its end plus the
    delay; NULL if no row comes so late. That row is later than all before it, and such
    rows rise in time, so the earliest of them for each minute is all that is searched: one
    row for a minute of the stream, whatever the number of messages.
    """
    flagged = ET.with_watermark_flags(rows.select("timestamp", *ORDER), "timestamp", *ORDER,
                                      delay_seconds=delay_seconds)
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    windows = flagged.filter(~F.col("late")).groupBy(F.col("window.end").alias("minute")).agg(F.lit(True).alias("emitted"))
    # A row closes windows that end up to the start of the minute it lies in, less the delay.
    rising = flagged.filter(F.col("watermark").isNull() | (F.col("timestamp") - delay > F.col("watermark")))
    closing = rising.groupBy(F.date_trunc("minute", F.col("timestamp") - delay).alias("minute")).agg(
        F.min("timestamp").alias("closed_at"))
    onward = Window.orderBy("minute").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (windows.join(closing, "minute", "full")
            .withColumn("emitted_at", F.min("closed_at").over(onward)).filter("emitted")
            .select((F.col("minute") - F.expr("INTERVAL 1 MINUTE")).alias("window_start"),
                    F.col("minute").alias("window_end"), "emitted_at",
                    ((F.unix_micros("emitted_at") - F.unix_micros("minute")) / 1_000_000).alias("delay_seconds")))


def monitor_lag(topic: DataFrame, outlines: DataFrame, line_work: DataFrame) -> DataFrame:
    """``emission_lag`` for the five reports of the live monitor."""
    every = ["tsunami_plate_intensity", "tsunami_region_damage", "tsunami_country_causes"]
    quakes = parsed(topic).filter(F.col("cause") == F.lit("Earthquake"))
    near = border_hotspot_rows(topic, outlines, line_work)
    lags = [emission_lag(topic).withColumn("report", F.explode(F.array(*map(F.lit, every)))),
            emission_lag(quakes).withColumn("report", F.lit("tsunami_plate_history")),
            emission_lag(near).withColumn("report", F.lit("tsunami_border_hotspots"))]
    return reduce(DataFrame.unionByName, lags).select(
        "report", "window_start", "window_end", "emitted_at", "delay_seconds")


def dedup_first(topic: DataFrame) -> DataFrame:
    """First record of each id (NULL ids together) in arrival order, never late-dropped."""
    rows = parsed(topic).select("id", "partition", "offset", "timestamp", *ORDER)
    return ET.first_per_key(rows, "id", *ORDER).select("id", "partition", "offset", "timestamp")


def top_groups(groups: DataFrame, by: str, tie: list[str], k: int = 10) -> DataFrame:
    """The k largest groups across all windows (ties: earlier window, then the
    tie columns, NULL last), returned sorted by window."""
    order = [F.desc(by), F.asc("window_start")] + [F.asc_nulls_last(c) for c in tie]
    return groups.orderBy(*order).limit(k).orderBy("window_start", *[F.asc_nulls_last(c)
                                                                      for c in tie])


def top_cause_by_country(topic: DataFrame) -> DataFrame:
    """Per window and country, the most common cause (ties: smallest, NULL last)."""
    g = RP.country_causes(on_time(parsed(topic)))
    best = F.min_by(F.struct("cause", "source_count"),
                    F.struct(-F.col("source_count"), F.col("cause").isNull(), F.col("cause")))
    return (g.groupBy("window_start", "window_end", "country").agg(best.alias("b"))
            .select("window_start", "window_end", "country", "b.cause", "b.source_count"))
