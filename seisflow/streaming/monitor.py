"""The live tsunami monitor: five minute-window reports over the tsunami topic.

One streaming query per report, each with its own checkpoint: offsets, the event time reached,
the rows of open windows and, for the border report, the first row of every id. A restart
resumes where it stopped, and for ordered topics it doesn't matter where batches begin and
end (``streaming.batches``). Closed windows go to two sinks: a search index, where every
document carries an id built from the report, window and group (a retried batch rewrites
the same documents instead of adding new ones), and the console. The static inputs
(outlines, borders, plate statistics, peak-year borders) are loaded once per run and
broadcast into the stateless stream-static joins.

Heartbeat records (key ``HEARTBEAT_KEY``, no payload) advance event time without being counted;
a producer sends one when a feed goes quiet so that open windows close.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from seisflow.streaming import reports as RP
from seisflow.streaming.batches import first_rows, windows_by_batch
from seisflow.streaming.parse import parse_messages
from seisflow.streaming.stored import top_groups

HEARTBEAT_KEY = "__heartbeat__"

REPORTS = ["tsunami_plate_intensity", "tsunami_region_damage", "tsunami_country_causes",
           "tsunami_plate_history", "tsunami_border_hotspots"]

# Group columns of each report, which with the window start identify a document.
REPORT_KEYS = {
    "tsunami_plate_intensity": ["plate_name"],
    "tsunami_region_damage": ["region"],
    "tsunami_country_causes": ["country", "cause"],
    "tsunami_plate_history": ["plate_name"],
    "tsunami_border_hotspots": ["plate_name", "neighbor_plate"],
}


@dataclass
class Statics:
    """Static inputs of the monitor, loaded once per run."""
    outlines: DataFrame
    line_work: DataFrame
    plate_stats: DataFrame
    peak_borders: DataFrame

    def persisted(self) -> Statics:
        return Statics(*[d.persist(StorageLevel.MEMORY_AND_DISK) for d in
                         (self.outlines, self.line_work, self.plate_stats, self.peak_borders)])


def parsed_stream(raw: DataFrame, order: Sequence[str]) -> DataFrame:
    """Parsed events with their order of arrival and ``_hb``; all heartbeats share an id of their own."""
    hb = F.coalesce(F.col("key") == F.lit(HEARTBEAT_KEY).cast("binary"), F.lit(False))
    events = parse_messages(raw.withColumn("_hb", hb), keep=["_hb", *order])
    return events.withColumn("id", F.when(F.col("_hb"), HEARTBEAT_KEY).otherwise(F.col("id")))


def report_rows(events: DataFrame, statics: Statics, order: Sequence[str]) -> dict[str, DataFrame]:
    """The rows that feed each report, whose event times alone move that report's watermark."""
    hb = F.col("_hb")
    used = ["timestamp", *order, "_hb"]
    contained = RP.contained_plates(events, statics.outlines)
    near = RP.nearest_border_within(contained.filter(~hb), statics.line_work)
    near = near.select("id", *used, "plate_name", "neighbor_plate", "distance_km").unionByName(
        events.filter(hb).select("id", *used), allowMissingColumns=True)
    by_plate = contained.select(*used, "plate_name", "ts_intensity", "cause", "eq_magnitude", "eq_depth")
    return {
        "tsunami_plate_intensity": by_plate.select(*used, "plate_name", "ts_intensity"),
        "tsunami_region_damage": events.select(
            *used, "region", "damage_total_description", "houses_total_description"),
        "tsunami_country_causes": events.select(*used, "country", "cause"),
        "tsunami_plate_history": by_plate.filter((F.col("cause") == F.lit("Earthquake")) | hb).drop("cause"),
        "tsunami_border_hotspots": first_rows(near, "id", order, ["plate_name"], newest=hb),
    }


def report_functions(statics: Statics) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """What each report makes of the rows of closed windows."""
    return {
        "tsunami_plate_intensity": RP.plate_intensity,
        "tsunami_region_damage": RP.region_damage,
        "tsunami_country_causes": RP.country_causes,
        "tsunami_plate_history": lambda rows: RP.plate_history(rows, statics.plate_stats),
        "tsunami_border_hotspots": lambda rows: RP.border_hotspots(rows, statics.peak_borders),
    }


def with_doc_id(df: DataFrame, report: str) -> DataFrame:
    """A stable document id from report, window start and group values."""
    parts = [F.lit(report), F.col("window_start").cast("string")] + [
        F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in REPORT_KEYS[report]]
    return df.withColumn("doc_id", F.sha2(F.concat_ws("\u0001", *parts), 256))


def index_and_console_sink(report: str, index_path: str, index_format: str = "json",
                           index_options: dict[str, str] | None = None,
                           console: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing a batch to the index and the console.

    With a file format the batch goes to ``<index_path>/batch=<id>``, replaced
    when a batch is retried; with a search-index connector format the document
    id makes the write an upsert. The console gets every row as a line of
    JSON, a partition at a time.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        docs = with_doc_id(batch, report).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if index_format in ("json", "parquet", "csv", "orc"):
                (docs.write.mode("overwrite").format(index_format)
                 .options(**(index_options or {})).save(f"{index_path}/batch={batch_id}"))
            else:
                (docs.write.mode("append").format(index_format)
                 .options(**(index_options or {})).save(index_path))
            if console:
                for row in docs.select(F.to_json(F.struct("*"))).toLocalIterator():
                    print(f"{report} {row[0]}")
        finally:
            docs.unpersist()
    return sink


def start_monitor(spark: SparkSession, raw_stream: DataFrame, statics: Statics,
                  checkpoint_root: str, index_root: str, index_format: str = "json",
                  index_options: dict[str, str] | None = None, console: bool = True,
                  reports: list[str] | None = None, state_partitions: int | None = None,
                  order: Sequence[str] = ("partition", "offset"),
                  in_order: bool = False) -> dict[str, StreamingQuery]:
    """Start one query per report; returns them by report name.

    ``order`` names the columns that say where a record stands in the topic, and ``in_order``
    whether records arrive in that order over all partitions, as they do from one partition
    or a stored topic: then reports don't depend on how the topic is cut into batches.
    ``state_partitions`` sets how many partitions hold the ids that the border report has seen. A streaming query fixes that number at its first
    start and keeps it in its checkpoint, so it is chosen here, for new checkpoints
    only, and the session setting is restored afterwards.
    """
    streams = report_rows(parsed_stream(raw_stream, order), statics, order)
    functions = report_functions(statics)
    started: dict[str, StreamingQuery] = {}
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        for name in reports or REPORTS:
            checkpoint = f"{checkpoint_root.rstrip('/')}/{name}"
            sink = index_and_console_sink(name, f"{index_root.rstrip('/')}/{name}", index_format,
                                          index_options, console)
            started[name] = (
                streams[name].writeStream.outputMode("update").queryName(name)
                .option("checkpointLocation", checkpoint)
                .foreachBatch(windows_by_batch(
                    functions[name], sink, f"{checkpoint}-windows", order=order, in_order=in_order, heartbeat="_hb",
                    new_only=name == "tsunami_border_hotspots"))
                .start())
    except Exception:
        stop_all(started)
        raise
    finally:
        spark.conf.set(key, previous)
    return started


def start_leaderboard(groups: DataFrame, by: str, tie: Sequence[str], checkpoint: str,
                      emit: Callable[[DataFrame, int], None], k: int = 10) -> StreamingQuery:
    """Give ``emit`` the ``k`` largest groups of all windows after every batch.

    ``groups`` is a windowed report over the live stream. A late row may lift any old
    window, so none is forgotten: the state holds one row per window and group.
    """
    return (groups.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda found, batch_id: emit(top_groups(found, by, list(tie), k), batch_id)).start())


def start_first_messages(raw_stream: DataFrame, checkpoint: str, folder: str,
                         order: Sequence[str] = ("partition", "offset")) -> StreamingQuery:
    """Keep the first message of each tsunami id for the life of the stream.

    Whatever order messages are read in, and across restarts, ``first_messages`` over
    ``folder`` gives the first of each id by ``order``.
    """
    kept = list(dict.fromkeys([*order, "partition", "offset"]))
    rows = first_rows(parse_messages(raw_stream, keep=kept).select("id", *kept, "timestamp"), "id", order)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).start())


def first_messages(spark: SparkSession, folder: str, order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """What ``start_first_messages`` has found so far."""
    return first_rows(spark.read.parquet(folder).drop("batch"), "id", order)


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        if q.isActive:
            q.stop()


def run_until_any_stops(spark: SparkSession, queries: dict[str, StreamingQuery]) -> None:
    """Block until one report stops or fails, then stop all of them."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        stop_all(queries)


def drain(queries: dict[str, StreamingQuery]) -> None:
    """Process everything available now in every report; on a failure stop all
    reports and raise."""
    try:
        for q in queries.values():
            q.processAllAvailable()
    except Exception:
        stop_all(queries)
        raise


def index_rows(spark: SparkSession, index_root: str, report: str,
               index_format: str = "json", distinct: bool = True) -> DataFrame:
    """The documents a file index holds for a report: one per document id, or,
    with ``distinct=False``, every row written by a committed batch."""
    docs = spark.read.format(index_format).load(f"{index_root.rstrip('/')}/{report}")
    return docs.dropDuplicates(["doc_id"]) if distinct else docs
