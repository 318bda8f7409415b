"""Pack tokenized documents into sequences of fixed length by whole patterns of lengths.

A sequence is a pattern of a few piece lengths. The lengths' histogram is all that the plan
depends on: non-negative least squares finds how often each pattern repeats so that the
patterns use up the histogram, the repeats are rounded, and what is left is packed best fit,
again by length and count. The plan's size depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import named, stored
from seisflow.llm.tokens import ROOM, TextEncoder, grouped, shared_tokenizer

TEXT_CHARS = 2_000_000
ROUNDS = 400


def full_patterns(size: int) -> np.ndarray:
    """All ways to fill ``size`` with one to three lengths, longest first, zeros for none."""
    first = np.arange(1, size + 1)
    pairs = [(a, b) for a in first for b in range(-(-(size - a) // 2), min(a, size - a) + 1)]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return np.stack([a, b, size - a - b], axis=1)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to ``counts`` in least squares.

    Projected gradient steps with momentum. Short lengths count less: what is left of them
    fills gaps.
    """
    size = len(counts)
    weight = np.where(np.arange(size) < size // 8, 0.3, 1.0)
    weight[0] = 0
    used = np.bincount(patterns.ravel(), minlength=size)
    step = 1 / (3.0 * max(1, (weight * used).max()))
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(ROUNDS):
        made = sum(np.bincount(patterns[:, k], ahead, size) for k in range(3))
        gap = weight * (made - counts)
        new = np.maximum(0, ahead - step * gap[patterns].sum(axis=1))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - repeats)
        repeats, pace = new, next_pace
    return repeats


def best_fit(left: np.ndarray, size: int, plan: Counter) -> None:
    """Add the remaining lengths to ``plan``, longest first, each into the fullest gap."""
    gaps: dict[int, Counter] = defaultdict(Counter)
    for length in range(size, 0, -1):
        todo = int(left[length])
        while todo:
            room = min((g for g in gaps if g >= length), default=size)
            if room == size and not gaps.get(size):
                each = size // length
                some, used = (todo // each, each) if todo >= each else (1, todo)
                gaps[size - used * length][(length,) * used] += some
                todo -= some * used
                continue
            pattern, there = next(iter(gaps[room].items()))
            some = min(todo, there)
            gaps[room][pattern] -= some
            if not gaps[room][pattern]:
                del gaps[room][pattern]
            if not gaps[room]:
                del gaps[room]
            gaps[room - length][pattern + (length,)] += some
            todo -= some
    for own in gaps.values():
        plan.update(own)


def plan_patterns(counts: np.ndarray) -> Counter:
    """Patterns of lengths and their repeats that use up ``counts`` (by length, from 0)."""
    size, left, plan = len(counts) - 1, counts.copy(), Counter()
    if not counts[1:].any():
        return plan
    patterns = full_patterns(size)
    repeats = fitted_repeats(patterns, counts.astype(float))
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    for at in np.flatnonzero(rounded):
        need = Counter(int(x) for x in patterns[at] if x)
        some = min(int(rounded[at]), *(int(left[x]) // n for x, n in need.items()))
        if some:
            plan[tuple(int(x) for x in patterns[at] if x)] += some
            for x, n in need.items():
                left[x] -= some * n
    best_fit(left, size, plan)
    return plan


def places(plan: Counter, size: int) -> tuple[np.ndarray, ...]:
    """For each run of pieces of a length: its key (length and first rank), sequence, offset."""
    runs, ranks, sequence = [], np.zeros(size + 1, np.int64), 0
    for pattern, repeats in plan.items():
        offset = 0
        for length in pattern:
            runs.append(((length << 48) + int(ranks[length]), sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def pack_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   tokenizer: str | None = None, end_id: int = 2, size: int = 1024, remembered: int = ROOM) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` ids as the plan finds.

    A document is its text's ids (null: none) and ``end_id``. Only documents over ``size``
    are cut: all pieces but the first have ``size`` ids. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset. Rows that repeat an id are
    documents of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared = shared_tokenizer(spark, tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        encoder, seen = TextEncoder(*shared.value, remembered), np.zeros(size + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            at, rows = [], []
            for some in grouped(list(enumerate(texts)), list(map(len, texts)), TEXT_CHARS):
                for (row, _), ids in zip(some, encoder.encode([t for _, t in some])):
                    ids += end
                    total = len(ids) // 4
                    start, stop = 0, total % size or size
                    for piece in range(-(-total // size)):
                        at.append(row)
                        rows.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]),
                                     int(seen[stop - start])))
                        seen[stop - start] += 1
                        start, stop = stop, stop + size
            piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(at, pa.int64())),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(length), "ids_crc32": pa.array(crc),
                "part": pa.array(np.full(len(at), part), pa.int32()), "nth": pa.array(nth)})

    cut = stored(docs.select(named(doc_id).alias("doc_id"), named(text).alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint,"
                " part int, nth bigint"), "pieces")
    by_part = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    table = spark.sparkContext.broadcast(places(plan_patterns(counts), size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = cut.join(by_part.select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
        ["length", "part"])

    def placed(batches):
        keys, sequences, offsets = table.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            key = (batch.column("length").to_numpy() << 48) + rank
            run = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
                | {"sequence_id": pa.array(sequences[run] + key - keys[run]),
                   "offset": pa.array(offsets[run])})

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        placed, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint,"
                " sequence_id bigint, offset bigint")
