"""Nearest vectors by inner product, with multi-probe p-stable hashing.

The index is dealt into shards of bounded size. A shard hashes its vectors into several
tables by random projections cut into cells. A query visits the buckets around its own in the
order in which they are likely to hold near vectors, judged by its distance to the cells'
borders, merges what the tables hold there, and ranks it by exact inner product.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import named

#: Tables, projections of each, width of a cell on the unit sphere, and buckets visited of each.
TABLES, PROJECTIONS, WIDTH, PROBES = 5, 6, 1.6, 180
SHARD_VECTORS, BLOCK_QUERIES, CHUNK = 16_384, 2_048, 128
MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


def usable(vector: Column) -> Column:
    """Whether a vector has a length, and neither nulls nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _cells(points: np.ndarray, directions: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return (points @ directions + shift) / WIDTH


def _bucket(cells: np.ndarray) -> np.ndarray:
    return (cells + 512) @ (1024 ** np.arange(PROJECTIONS))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           longest: float, top: int) -> pd.DataFrame:
    """The ``top`` nearest of one shard's vectors for each query, without the query's own row.

    Equal vectors are indexed once. The vectors get one more coordinate that puts them all on a
    sphere, where the nearest point has the largest inner product.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    points, of = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.argsort(of.ravel(), kind="stable")
    begins = np.concatenate([[0], np.cumsum(np.bincount(of.ravel()))])
    sphere = points / longest
    sphere = np.column_stack([sphere, np.sqrt(np.maximum(0, 1 - (sphere**2).sum(axis=1)))])
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    asked = np.column_stack([asked, np.zeros(len(asked))])
    random = np.random.default_rng(11)
    tables = []
    for _ in range(TABLES):
        directions, shift = random.normal(size=(sphere.shape[1], PROJECTIONS)), random.uniform(0, WIDTH, PROJECTIONS)
        tables.append((directions, shift, *np.unique(
            _bucket(np.floor(_cells(sphere, directions, shift)).astype(np.int64)), return_inverse=True)))
    out = []
    for at in range(0, len(asked), CHUNK):
        some = asked[at:at + CHUNK]
        found = np.zeros((len(some), len(points)), bool)
        for directions, shift, buckets, bucket_of in tables:
            cells = _cells(some, directions, shift)
            home = np.floor(cells).astype(np.int64)
            below = cells - home
            cost = np.stack([below**2, np.zeros_like(below), (1 - below) ** 2], axis=-1)
            cost = sum(cost[:, k, :][:, MOVES[:, k] + 1] for k in range(PROJECTIONS))
            likely = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
            wanted = _bucket(home[:, None, :] + MOVES[likely])
            place = np.minimum(np.searchsorted(buckets, wanted), len(buckets) - 1)
            visited = np.zeros((len(some), len(buckets)), bool)
            row, col = np.nonzero(buckets[place] == wanted)
            visited[row, place[row, col]] = True
            found |= visited[:, bucket_of.ravel()]
        found[found.sum(axis=1) <= top] = True
        for k, own in enumerate(found):
            near = np.flatnonzero(own)
            exact = points[near] @ queries[at + k]
            if len(near) > top + 1:  # one more than asked for, since one may be the query itself, and all ties
                cut = np.partition(exact, len(exact) - top - 1)[-top - 1]
                near = near[exact >= cut - 1e-9 * (1 + abs(cut))]
            exact = np.einsum("ij,j->i", points[near], queries[at + k])
            rows = [(i, s) for p, s in zip(near, exact)
                    for i in ids[by_point[begins[p]:min(begins[p] + top + 1, begins[p + 1])]].tolist()
                    if i != query_ids[at + k]]
            rows.sort(key=lambda r: (-r[1], r[0]))
            out += [(query_ids[at + k], i, s) for i, s in rows[:top]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id",
            embedding: str = "embedding", top: int = 20) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id. Null, zero and
    non-finite vectors, those of another length than the most frequent, and rows with a null id
    take no part. Rows that repeat a query's id aren't its neighbours. If a query finds too few
    in the visited buckets of a shard, it ranks the whole shard.
    """
    rows = vectors.select(named(vec_id).cast("long").alias("vec_id"),
                          named(embedding).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    length, n, asked, longest = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asks"), F.max(norm)).orderBy(
        F.desc("n"), F.desc("length")).first() or (0, 0, 0, None)
    shards, blocks = -(-n // SHARD_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    rows = rows.where(F.size("vector") == F.lit(length))
    spread = F.xxhash64("vec_id")
    index = rows.select("vec_id", "vector", F.pmod(spread, F.lit(shards)).alias("shard"),
                        F.explode(_numbers(blocks)).alias("block"))
    queries = rows.where("asks").select("vec_id", "vector", F.pmod(spread, F.lit(blocks)).alias("block"),
                                        F.explode(_numbers(shards)).alias("shard"))

    def both(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(held["vec_id"].to_numpy(), np.stack(held["vector"]), asking["vec_id"].to_numpy(),
                      np.stack(asking["vector"]), longest, top)

    found = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(
        both, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, top)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.less")).alias("score")))
