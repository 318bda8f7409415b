"""Connected components of links, by contraction, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id in it.

    Each round every node joins the neighbour (or itself) that comes first in an order
    drawn anew, and links between merged nodes go on. A round leaves a fixed share of the
    nodes in expectation, whatever the shape, so long chains and large stars end alike soon.
    """
    left = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    merged = stored(left.select(F.col("a").alias("id")).union(left.select("b")).distinct()
                    .select("id", F.col("id").alias("root")), "roots")
    turn = 0
    while not left.isEmpty():
        turn += 1

        def drawn(column, turn=turn):
            return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("draw"), F.col(column).alias("id"))

        both = left.union(left.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min(drawn("b")).alias("best"))
                      .select(F.col("a").alias("id"), F.least("best", drawn("a")).getField("id").alias("to")),
                      "steps")
        merged = stored(merged.join(step.withColumnRenamed("id", "root"), "root", "left")
                        .select("id", F.coalesce("to", "root").alias("root")), "roots")
        left = stored(left.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                      .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
                      .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .distinct(), "links")
    names = merged.groupBy("root").agg(F.min("id").alias("component"))
    return merged.join(names, "root").select("id", "component")
