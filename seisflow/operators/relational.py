"""General relational operators: guarded broadcast, top rows per group, ranks,
band histograms, minimum-support filters and top-k.

All of them are compositions of DataFrame calls that Catalyst plans; the
per-group picks are single aggregations (``min`` over a struct) so they reuse
partial aggregation instead of sorting whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def fits(df: DataFrame, max_units: int, weight: Column | None = None) -> tuple[DataFrame, bool]:
    """``df``, persisted, and whether it has at most ``max_units`` rows, or, with ``weight`` (for
    example the length of an array column), at most that many units in total."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    size = kept.count() if weight is None else (kept.agg(F.sum(weight)).first()[0] or 0)
    return kept, size <= max_units


def bounded_broadcast(df: DataFrame, max_units: int, weight: Column | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking its size with ``fits``.

    The side is persisted first so the check and the join share one
    computation. Beyond the bound the DataFrame is returned unhinted and Spark
    plans an ordinary shuffle join on the same keys.
    """
    kept, small = fits(df, max_units, weight)
    return F.broadcast(kept) if small else kept


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure CPU-heavy row work can use every core.

    A small input (one file with one row group) scans as a single partition,
    and everything map-side after it would run in one task. When the plan has
    fewer partitions than the cluster's default parallelism (or
    ``min_partitions``), the rows are dealt round-robin across that many; a
    large input already has enough partitions and is left as it is.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive computed columns that are evaluated exactly once per row.

    The optimizer pushes a filter below the projection that defines a column
    and substitutes the column's expression into the filter, so a filter such
    as ``distance IS NOT NULL`` would evaluate the whole geometry a second
    time. Columns produced by a one-row generator (``inline`` of a one-element
    array) are not substituted: later filters read the computed values.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def _order(c: Column | str, descending: bool, nulls_last: bool = True) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def top_row_per_group(df: DataFrame, keys: Sequence[str],
                      order: Sequence[tuple[str, bool]]) -> DataFrame:
    """The whole first row per group under ``order`` ((column, descending) pairs,
    NULLs last). Planned as a window-group limit, so each partition keeps only
    its current best row per key."""
    w = Window.partitionBy(*keys).orderBy(*[_order(c, d) for c, d in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def rank_within(df: DataFrame, keys: Sequence[str], by: str, descending: bool = True,
                out: str = "rank") -> DataFrame:
    """Rank with ties sharing a rank and gaps after them; all rows kept."""
    w = Window.partitionBy(*keys).orderBy(_order(by, descending))
    return df.withColumn(out, F.rank().over(w).cast("int"))


def band_counts(value: Column, edges: Sequence[float], names: Sequence[str]) -> list[Column]:
    """One count column per half-open band ``[edges[i], edges[i+1])``; the last
    band is open. Empty bands count 0."""
    cols = []
    for i, name in enumerate(names):
        cond = value >= F.lit(edges[i])
        if i + 1 < len(edges):
            cond = cond & (value < F.lit(edges[i + 1]))
        cols.append(F.count_if(cond).alias(name))
    return cols


def min_support(count_col: Column, label_col: Column, labels: Sequence[str],
                minimums: Sequence[int]) -> Column:
    """Predicate: the group's count reaches the minimum of its band label."""
    need = None
    for lab, m in zip(labels, minimums):
        need = F.when(label_col == F.lit(lab), F.lit(m)) if need is None else \
            need.when(label_col == F.lit(lab), F.lit(m))
    return count_col >= need


def extreme_rows(df: DataFrame, key: str, values: Sequence[str], tie: Sequence[Column],
                 keep: Sequence[str]) -> DataFrame:
    """Per ``key``, for each of ``values``: the row with the largest one (NULLs last), ties
    broken by ``tie`` ascending. Returns ``key`` and, under each value's name, a struct of that
    value and the ``keep`` columns of its row.

    The largest values per key are a hash aggregation of plain numbers; only rows holding
    one (found through a broadcast of that small per-key table) reach the tie-break,
    which orders structs and so needs a sort-based aggregation. The input itself is never
    sorted, and read twice however many values there are.
    """
    top = df.groupBy(F.col(key).alias("_key")).agg(*[F.max(v).alias(f"_top_{v}") for v in values])
    holds = {v: F.col(v).eqNullSafe(F.col(f"_top_{v}")) for v in values}
    at_top = df.join(F.broadcast(top), F.col(key).eqNullSafe(F.col("_key"))).where(reduce(Column.__or__, holds.values()))
    ties = [t.alias(f"_t{i}") for i, t in enumerate(tie)]
    best = at_top.groupBy(key).agg(*[
        F.min(F.when(holds[v], F.struct(*ties, F.struct(v, *keep).alias("row")))).alias(v) for v in values])
    return best.select(key, *[F.col(f"{v}.row").alias(v) for v in values])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows under a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
