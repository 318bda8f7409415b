"""Tell independent earthquakes from their foreshocks and aftershocks.

Every event has a window in space and time that grows with its magnitude. Taken from the
strongest down, an event that no earlier one has claimed is a mainshock and claims all events
in its window. Taking turns one by one can't be distributed, but most turns don't touch
each other, so each round takes many:

* Events get a number in order of their turns, and a cell in a grid for their magnitude class,
  whose cells are as large as the class's largest window.
* Events outside the windows of all earlier turns are mainshocks. Those in the windows
  of new mainshocks are claimed and leave, and the next round begins.
* A swarm may put any number of events in a cell. A crowded cell is one row that stands for all
  its events: it holds back whatever one of them might reach, until its turns have come. So
  nothing pairs all events of a swarm, and only the number of rounds depends on it.

At the end each event goes to the first mainshock whose window it lies in. Most of these pairs
are known from the first round.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions import geo
from seisflow.operators.relational import with_computed
from seisflow.plans.reports import earthquakes
from seisflow.session import stored

#: Events in a cell from which on they are looked at together.
CROWD = 64
#: Magnitudes at which classes begin; the first also holds all below.
CLASSES = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 6.5]
#: The same where events meet single windows. Fewer classes and cells ``WIDE`` times a window
#: mean fewer copies of events and windows to send, for more distances to measure.
WIDE_CLASSES, WIDE = [0.0, 2.0, 4.0, 5.5], 2
DAY = 86_400_000_000


def window_km(magnitude: Column) -> Column:
    """Gardner-Knopoff: how far an event's window reaches."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def window_days(magnitude: Column) -> Column:
    """Gardner-Knopoff: how long before and after an event its window lasts."""
    return F.pow(F.lit(10.0), F.when(magnitude >= 6.5, 0.032 * magnitude + 2.7389)
                 .otherwise(0.5409 * magnitude - 0.547))


def _in_order(events: DataFrame) -> DataFrame:
    """Events with the number of their turn."""
    order = [F.desc("magnitude"), "time", "id"]
    placed = events.select("id", "time", "magnitude", *[F.col(c).cast("double").alias(c) for c in ("longitude", "latitude")])
    # Ids that increase along sorted ranges are numbers in that order.
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("turn", F.monotonically_increasing_id()), "turns")


@dataclass
class Grid:
    """Cells in space and time for each class of magnitudes, ``wide`` times its largest window."""
    classes: list[float]
    sizes: Column

    @classmethod
    def of(cls, spark: SparkSession, classes: list[float], most: float, wide: int = 1) -> Grid:
        tops = spark.range(1).select(*[
            F.struct(F.greatest(*[window_km(F.lit(m)) for m in edge]), F.greatest(*[window_days(F.lit(m)) for m in edge]))
            for edge in zip(classes, [*classes[1:], max(most, classes[-1])])]).first()
        return cls(classes, F.array(*[F.struct(F.lit(km * wide).alias("km"), F.lit(days * DAY * wide).alias("span"))
                                      for km, days in tops]))

    def level(self) -> Column:
        return F.size(F.filter(F.array(*[F.lit(c) for c in self.classes[1:]]), lambda c: c <= F.col("magnitude")))

    def cell(self, level: Column, at: Column, micros: Column) -> Column:
        """Three indexes in space and one in time."""
        size = F.get(self.sizes, level)
        return F.concat(F.transform(at, lambda x: F.floor(x / size["km"])), F.array(F.floor(micros / size["span"])))


def _at() -> Column:
    """An event's place on a sphere of km."""
    lon, lat, radius = F.radians("longitude"), F.radians("latitude"), geo.EARTH_RADIUS_M / 1000
    return F.array(F.cos(lat) * F.cos(lon) * radius, F.cos(lat) * F.sin(lon) * radius, F.sin(lat) * radius)


def _key(level: Column, cell: Column) -> Column:
    return F.xxhash64(level, cell)


def _around(low: Column, high: Column) -> Column:
    """All cells between two corners."""
    def longer(cells: Column, axis: int) -> Column:
        steps = F.sequence(low[axis], high[axis])
        return F.flatten(F.transform(cells, lambda c: F.transform(steps, lambda i: F.concat(c, F.array(i)))))

    return reduce(longer, range(4), F.array(F.array().cast("array<bigint>")))


def _claims(strong: DataFrame, grid: Grid) -> DataFrame:
    """An event's window once for each cell that it touches, with the cell's key."""
    placed = with_computed(strong, {"km": window_km(F.col("magnitude")), "span": window_days(F.col("magnitude")) * DAY,
                                    "at": _at(), "level": grid.level()})
    reach = _around(*[grid.cell(F.col("level"), F.transform("at", lambda x: x + side * F.col("km")),
                                F.col("micros") + side * F.col("span")) for side in (-1, 1)])
    return placed.select(
        F.col("turn").alias("claimer"), F.col("micros").alias("its_micros"), F.col("longitude").alias("its_longitude"),
        F.col("latitude").alias("its_latitude"), "magnitude", "level", F.explode(reach).alias("cell")).withColumn(
        "key", _key(F.col("level"), F.col("cell"))).drop("level", "cell")


def _near(strong: DataFrame, events: DataFrame, grid: Grid) -> DataFrame:
    """(turn, claimer) for the events in the windows of ``strong`` whose turns come later."""
    near = geo.sphere_km(*[F.col(c) for c in ("its_longitude", "its_latitude", "longitude", "latitude")])
    return (_probes(events, grid).select("key", "turn", "micros", "longitude", "latitude")
            .join(_claims(strong, grid), "key").where(
                (F.col("claimer") < F.col("turn"))
                & (F.abs(F.col("micros") - F.col("its_micros")) <= window_days(F.col("magnitude")) * DAY))
            .where(near <= window_km(F.col("magnitude"))).select("turn", "claimer"))


def _probes(events: DataFrame, grid: Grid) -> DataFrame:
    """An event once for each class that may claim it, with the key of its cell there."""
    placed = with_computed(events, {"at": _at(), "level": grid.level()})
    cell = grid.cell(F.col("class"), F.col("at"), F.col("micros"))
    return placed.withColumn("class", F.explode(F.sequence("level", F.lit(len(grid.classes) - 1)))).withColumn(
        "key", _key(F.col("class"), cell)).drop("class", "at", "level")


def _crowds(events: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The earliest turns of crowded cells, the later turns that one of those cells may reach, and
    the events in no crowded cell."""
    celled = with_computed(events, {"at": _at(), "level": grid.level()}).withColumn(
        "cell", grid.cell(F.col("level"), F.col("at"), F.col("micros")))
    crowded = stored(celled.groupBy("level", "cell").agg(F.count("*").alias("n"), F.min("turn").alias("first")).where(
        F.col("n") > CROWD).drop("n"), "crowds")
    around = _around(F.transform("cell", lambda c: c - 1), F.transform("cell", lambda c: c + 1))
    reached = (crowded.select("level", "first", F.explode(around).alias("cell"))
               .groupBy(_key(F.col("level"), F.col("cell")).alias("key")).agg(F.min("first").alias("first")))
    held = stored(_probes(events, grid).select("key", "turn").join(reached, "key").where("first < turn")
                  .select("turn").distinct(), "held")
    return (crowded.select(F.col("first").alias("turn")), held,
            celled.join(crowded.drop("first"), ["level", "cell"], "left_anti").select(events.columns))


def decluster(events: DataFrame) -> DataFrame:
    """(id, mainshock_id, role): the mainshock of every earthquake, which may be itself.

    ``events`` has one row per id. Those that aren't earthquakes or lack a time, place or
    magnitude are left out. Turns go by magnitude, then time, then id. Roles are mainshock,
    foreshock (earlier than its mainshock) and aftershock.
    """
    known = _in_order(earthquakes(events).dropna(subset=["time", "longitude", "latitude", "magnitude"]))
    most = float(known.agg(F.max("magnitude")).first()[0] or 0)
    grid = Grid.of(known.sparkSession, CLASSES, most)
    wide = Grid.of(known.sparkSession, WIDE_CLASSES, most, WIDE)
    every = known.select("turn", F.unix_micros("time").alias("micros"), "longitude", "latitude",
                         F.col("magnitude").cast("double").alias("magnitude"))
    left, rounds = every, []
    while not left.isEmpty():
        firsts, held, alone = _crowds(left, grid)
        pairs = stored(_near(alone, left, wide), "claims")
        new = stored(left.join(pairs.select("turn").union(held).distinct(), "turn", "left_anti"), "mainshocks")
        # Of a crowded cell only the first may be new, and whatever it claims was held back.
        crowded = new.join(firsts, "turn", "left_semi")
        gone = (pairs.join(new.select(F.col("turn").alias("claimer")), "claimer").select("turn")
                .union(_near(crowded, left.join(held, "turn", "left_semi"), wide).select("turn"))
                .union(new.select("turn")).distinct())
        rounds.append((new, crowded, pairs, held))
        left = stored(left.join(gone, "turn", "left_anti"), "unclaimed")
    if not rounds:
        return known.select("id", F.col("id").alias("mainshock_id"), F.lit("mainshock").alias("role"))
    # The first round met all events in the windows of those outside crowds. The other mainshocks
    # were in crowds then, or came first in one, and can claim only what was held back.
    _, crowded, pairs, held = rounds[0]
    mainshocks = reduce(DataFrame.union, [new for new, *_ in rounds])
    others = reduce(DataFrame.union, [new for new, *_ in rounds[1:]], crowded)
    claimed = (pairs.join(mainshocks.select(F.col("turn").alias("claimer")), "claimer").select("turn", "claimer")
               .union(_near(others, every.join(held, "turn", "left_semi"), wide))
               .groupBy("turn").agg(F.min("claimer").alias("claimer")))
    claimer = known.select(F.col("turn").alias("claimer"), F.col("id").alias("mainshock_id"), F.col("time").alias("its_time"))
    return known.select("turn", "id", "time").join(claimed.join(claimer, "claimer"), "turn", "left").select(
        "id", F.coalesce("mainshock_id", "id").alias("mainshock_id"), F.when(F.col("claimer").isNull(), "mainshock")
        .when(F.col("time") < F.col("its_time"), "foreshock").otherwise("aftershock").alias("role"))
