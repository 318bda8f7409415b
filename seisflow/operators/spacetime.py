"""Space-time range join: anchors paired with every event near them in space and
calendar time.

Spark has no range join, and a join without an equality key becomes a nested
loop. Here both sides get cell keys and the join is an ordinary equi-join:

* time: the UTC calendar day, in bins as wide as the day window, so an anchor
  touches at most two bins;
* latitude: bands of ``lat_band_deg`` degrees (wider than the radius), so an
  anchor touches at most three;
* longitude: each band is cut into cells about ``lon_cell_deg`` wide at the
  band's poleward edge, so cells shrink in count towards the poles instead of
  in width; an anchor touches the cells its cap can reach, all of a band's
  cells only when the cap reaches a pole.

Each event sits in exactly one cell and every anchor lists each cell once, so a
pair meets exactly once; an exact distance and day filter follows. Skewed cells
(dense swarms) are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.functions import geo
from seisflow.operators.relational import bounded_broadcast


def _epoch_day(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def _lon_cells(band: Column, lat_band_deg: float, lon_cell_deg: float) -> Column:
    """Number of longitude cells of a latitude band (at least one)."""
    lo = band * lat_band_deg
    hi = lo + lat_band_deg
    edge = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * F.cos(F.radians(edge)) /
                                        lon_cell_deg).cast("int"))


def _cell_of(lon: Column, n: Column) -> Column:
    width = F.lit(360.0) / n
    return F.pmod(F.floor((lon + 180.0) / width).cast("int"), n)


def event_cells(df: DataFrame, time_col: str, lon_col: str, lat_col: str,
                day_bin: int, lat_band_deg: float, lon_cell_deg: float) -> DataFrame:
    band = F.floor(F.col(lat_col) / lat_band_deg).cast("int")
    return (df.withColumn("_tb", F.floor(_epoch_day(F.col(time_col)) / day_bin).cast("int"))
              .withColumn("_lb", band)
              .withColumn("_lc", _cell_of(F.col(lon_col), _lon_cells(band, lat_band_deg,
                                                                     lon_cell_deg))))


def anchor_cells(df: DataFrame, time_col: str, lon_col: str, lat_col: str,
                 day_from: int, day_to: int, radius_km: float, day_bin: int,
                 lat_band_deg: float, lon_cell_deg: float,
                 radius_m: float = geo.EARTH_RADIUS_M) -> DataFrame:
    """Every (time bin, band, cell) an anchor's window can reach, one row each."""
    rho = radius_km * 1000.0 / radius_m
    rho_deg = math.degrees(rho) + 1e-7
    d = _epoch_day(F.col(time_col))
    lat = F.col(lat_col)
    lon = F.col(lon_col)
    tb = F.sequence(F.floor((d + day_from) / day_bin).cast("int"),
                    F.floor((d + day_to) / day_bin).cast("int"))
    lb = F.sequence(F.floor((lat - rho_deg) / lat_band_deg).cast("int"),
                    F.floor((lat + rho_deg) / lat_band_deg).cast("int"))
    # Largest longitude offset of the cap; the whole circle when it reaches a pole.
    polar = (F.abs(lat) + rho_deg) >= 90.0
    half = F.when(polar, F.lit(360.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(rho)) /
                                 F.cos(F.radians(lat))))) + 1e-7)
    out = df.withColumn("_tb", F.explode(tb)).withColumn("_lb", F.explode(lb))
    n = _lon_cells(F.col("_lb"), lat_band_deg, lon_cell_deg)
    width = F.lit(360.0) / n
    first = F.floor((lon - half + 180.0) / width).cast("int")
    last = F.floor((lon + half + 180.0) / width).cast("int")
    cells = F.when(last - first + 1 >= n, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array_distinct(F.transform(F.sequence(first, last), lambda c: F.pmod(c, n))))
    return out.withColumn("_lc", F.explode(cells))


def space_time_pairs(anchors: DataFrame, events: DataFrame, *, time_col: str = "time",
                     lon_col: str = "longitude", lat_col: str = "latitude",
                     day_from: int = -3, day_to: int = 7, radius_km: float = 100.0,
                     lat_band_deg: float = 1.0, lon_cell_deg: float = 1.0,
                     radius_m: float = geo.EARTH_RADIUS_M,
                     anchor_prefix: str = "m_", event_prefix: str = "e_",
                     max_anchor_cells: int = 1_000_000) -> DataFrame:
    """All (anchor, event) pairs with ``day_from <= day(E) - day(A) <= day_to`` and
    great-circle distance <= ``radius_km``.

    Columns of each side come out with their prefix, plus ``day_diff`` and
    ``distance_km``. Rows with a NULL time or coordinate form no pair; an anchor
    that is also an event pairs with itself. Up to ``max_anchor_cells`` keys of anchors are
    broadcast, so the events stay where they are; beyond that both sides are shuffled.
    """
    day_bin = day_to - day_from + 1
    need = [time_col, lon_col, lat_col]
    a = anchors.dropna(subset=need)
    e = events.dropna(subset=need)
    a = a.select(*[F.col(c).alias(anchor_prefix + c) for c in a.columns])
    e = e.select(*[F.col(c).alias(event_prefix + c) for c in e.columns])
    ap, ep = anchor_prefix, event_prefix
    ak = anchor_cells(a, ap + time_col, ap + lon_col, ap + lat_col, day_from, day_to,
                      radius_km, day_bin, lat_band_deg, lon_cell_deg, radius_m)
    ek = event_cells(e, ep + time_col, ep + lon_col, ep + lat_col, day_bin,
                     lat_band_deg, lon_cell_deg)
    j = ek.join(bounded_broadcast(ak, max_anchor_cells), ["_tb", "_lb", "_lc"])
    dd = F.datediff(F.to_date(F.col(ep + time_col)), F.to_date(F.col(ap + time_col)))
    dist = geo.sphere_km(F.col(ap + lon_col).cast("double"), F.col(ap + lat_col).cast("double"),
                         F.col(ep + lon_col).cast("double"), F.col(ep + lat_col).cast("double"),
                         radius_m)
    return (j.withColumn("day_diff", dd.cast("int")).withColumn("distance_km", dist)
             .filter(F.col("day_diff").between(day_from, day_to) &
                     (F.col("distance_km") <= radius_km))
             .drop("_tb", "_lb", "_lc"))
