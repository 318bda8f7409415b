"""Event-time rules for stored streams and for batches of live ones.

A stream's watermark before a record is the largest event time of all earlier
records minus a delay; a record whose window ends at or before it is late.
Computed in batch over a stored topic this is a running maximum in arrival
order. A single global running window would put every row in one task, so the
maximum is a two-level prefix scan instead: rows are cut into chunks of
consecutive positions, each chunk's maximum is taken in parallel, the small
chunk table gets an exclusive running maximum, and each chunk then finishes its
own rows in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of the two-level running maximum: few enough to keep all cores busy.
CHUNK_ROWS = 1 << 14


def running_max_before(df: DataFrame, value_col: str, part_col: str, pos_col: str,
                       out: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``out``: the maximum of ``value_col`` over all rows strictly earlier in
    (``part_col``, ``pos_col``) order; NULL for the first row.

    The input is shuffled once by chunk; the in-chunk running maximum and the
    chunk's own maximum are both windows over that one shuffle, and the small
    chunk table is derived from the same windowed rows, so the input (and
    everything computed before it) is evaluated once.
    """
    by_chunk = Window.partitionBy(part_col, "_chunk")
    staged = (df.withColumn("_chunk", F.floor(F.col(pos_col) / chunk_rows))
              .withColumn("_inner", F.max(value_col).over(
                  by_chunk.orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_cmax", F.max(value_col).over(by_chunk)))
    chunks = (staged.groupBy(part_col, "_chunk").agg(F.max("_cmax").alias("_cmax2"))
              .withColumn("_prior", F.max("_cmax2").over(
                  Window.orderBy(part_col, "_chunk")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select(part_col, "_chunk", "_prior"))
    return (staged.join(chunks, [part_col, "_chunk"], "left")
            .withColumn(out, F.greatest("_prior", "_inner"))
            .drop("_chunk", "_prior", "_inner", "_cmax"))


def minute_window(ts: Column, size: str = "1 minute") -> Column:
    """Tumbling window struct ``<start, end>`` aligned to whole UTC units."""
    return F.window(ts, size)


def with_watermark_flags(df: DataFrame, time_col: str, part_col: str, pos_col: str,
                         delay_seconds: int = 10, window_size: str = "1 minute",
                         chunk_rows: int = CHUNK_ROWS, reached: Column | None = None) -> DataFrame:
    """Adds ``window`` (tumbling), ``watermark`` (per record) and ``late``.

    ``reached`` is the latest event time before the first row, if rows came before it."""
    out = running_max_before(df, time_col, part_col, pos_col, "_maxbefore", chunk_rows)
    latest = F.col("_maxbefore") if reached is None else F.greatest("_maxbefore", reached)
    return with_flags(out, time_col, latest, delay_seconds, window_size).drop("_maxbefore")


def with_flags(df: DataFrame, time_col: str, reached: Column, delay_seconds: int = 10,
               window_size: str = "1 minute") -> DataFrame:
    """Adds ``window``, ``watermark`` and ``late`` for rows that arrive when event time has
    ``reached`` that point."""
    return (df.withColumn("window", minute_window(F.col(time_col), window_size))
            .withColumn("watermark", reached - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
            .withColumn("late", F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))))


def drop_late(df: DataFrame, time_col: str, part_col: str, pos_col: str,
              delay_seconds: int = 10, window_size: str = "1 minute") -> DataFrame:
    """Keeps the records a watermarked window aggregation would count."""
    return with_watermark_flags(df, time_col, part_col, pos_col, delay_seconds,
                                window_size).filter(~F.col("late")).drop("watermark", "late")


def first_per_key(df: DataFrame, key: str, part_col: str, pos_col: str,
                  tiebreak: list[str] | None = None) -> DataFrame:
    """The first row per key (NULL keys together as one) in arrival order.

    An aggregation, not a window: partial aggregation collapses a hot key on
    the map side, so one key holding many rows never lands whole in one task.
    """
    order = [part_col, pos_col] + (tiebreak or [])
    cols = [c for c in df.columns if c != key]
    best = F.min(F.struct(*[F.col(c) for c in order],
                          *[F.col(c).alias("_v_" + c) for c in cols]))
    return (df.groupBy(key).agg(best.alias("_b"))
            .select(key, *[F.col("_b._v_" + c).alias(c) for c in cols]))
