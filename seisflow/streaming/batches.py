"""Window reports over micro-batches, independent of where one batch ends and the next begins.

Spark moves a stream's watermark between batches only, so which rows are late, and so
the reports, would depend on how the topic happens to be cut. Here a report carries the
latest event time it has met, and the rows of windows still open, from batch to batch.
Inside a batch every row meets the watermark that the rows before it leave, so late rows
are found one by one and any cut of an ordered stream gives the same windows. A window goes out once, in the
batch in which event time passes its end by the delay.

What is carried lies in a folder of its own for each batch. A batch that is tried again reads
what the batch before it left and writes the same result again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from seisflow.operators import eventtime as ET

DELAY_SECONDS = 10


def windows_by_batch(report: Callable[[DataFrame], DataFrame], emit: Callable[[DataFrame, int], None], folder: str,
                     *, order: Sequence[str], in_order: bool = True, heartbeat: str | None = None,
                     delay_seconds: int = DELAY_SECONDS, window_size: str = "1 minute",
                     new_only: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``report`` the on-time rows of closed windows.

    ``order`` names two columns: the part of the stream that a row comes from, and its position
    there. With ``in_order`` rows arrive in that order over all parts; without, as in a topic
    of several partitions, rows of one batch arrive together, and only earlier batches make
    a row late. ``emit`` gets the report's new rows and the batch id. ``folder`` must last as
    long as the stream's checkpoint; of what it holds only the last two batches are still
    needed. Rows whose ``heartbeat`` column is true move event time and are not reported. With
    ``new_only``, rows from earlier batches are skipped: for streams that send a key's first
    row again whenever the key comes back.
    """
    part, position = order

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{folder}/after-{batch_id - 1}").first() if batch_id else None
        seen = dict(before["seen"]) if before else {}
        if new_only and seen:
            last = F.create_map(*[F.lit(x) for pair in seen.items() for x in pair])
            batch = batch.where(F.col(position) > F.coalesce(last[F.col(part).cast("string")], F.lit(-1)))
        reached = F.timestamp_micros(F.lit(before["reached"] if before else None).cast("bigint"))
        flags = {"delay_seconds": delay_seconds, "window_size": window_size, "reached": reached}
        # Finding late rows reads the batch twice, so what feeds it is computed and kept first.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rows = None
        try:
            ends = batch.groupBy(F.col(part).cast("string")).agg(F.max(F.unix_micros("timestamp")), F.max(position)).collect()
            rows = (ET.with_watermark_flags(batch, "timestamp", *order, **flags) if in_order
                    else ET.with_flags(batch, "timestamp", **flags)).persist(StorageLevel.MEMORY_AND_DISK)
            latest = max((t for t in (*(r[1] for r in ends), before and before["reached"]) if t is not None), default=None)
            known = rows.where(~F.col("late")).drop("watermark", "late")
            if heartbeat:
                known = known.where(~F.col(heartbeat)).drop(heartbeat)
            if before:
                known = known.unionByName(spark.read.schema(known.schema).parquet(before["open"]))
            watermark = F.timestamp_micros(F.lit(latest).cast("bigint") - delay_seconds * 1_000_000)
            closed = F.coalesce(F.col("window.end") <= watermark, F.lit(False))
            emit(report(known.where(closed).drop("window")), batch_id)
            left = f"{folder}/open-{batch_id}-{uuid.uuid4().hex[:12]}"
            known.where(~closed).write.parquet(left)
            spark.createDataFrame([(latest, seen | {r[0]: r[2] for r in ends} if new_only else {}, left)],
                                  "reached bigint, seen map<string,bigint>, open string").coalesce(1) \
                .write.mode("append").parquet(f"{folder}/after-{batch_id}")
        finally:
            if rows is not None:
                rows.unpersist()
            batch.unpersist()

    return step


def first_rows(rows: DataFrame, key: str, order: Sequence[str], tie: Sequence[str] = (),
               newest: Column | None = None) -> DataFrame:
    """The first row of each key (null is one key) in order of arrival, for the life of a stream.

    A streaming aggregation whose state is that row, so neither the order within a batch nor a
    restart matters. In update mode a key is sent whenever it comes again, with its first
    row so far: a sink that replaces by key ends with the first of all. On a batch it is the
    plain answer. Keys with rows that ``newest`` is true for send the last of those instead.
    """
    rest = [c for c in rows.columns if c not in (key, *order, *tie)]
    row = F.struct(*order, *tie, F.struct(*rest).alias("rest"))
    best = F.min(row) if newest is None else F.coalesce(F.max(F.when(newest, row)), F.min(row))
    return rows.groupBy(key).agg(best.alias("first")).select(
        key, *[f"first.{c}" for c in (*order, *tie)], "first.rest.*")
