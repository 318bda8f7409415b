"""Remove long repeated passages with a distributed sort of suffixes.

Every stretch of ``LENGTH`` bytes is judged by the suffix that starts it. Suffixes go to
ranges of leading values whose splitters Spark samples; each range is sorted key by key and
neighbours are compared, the last of a range with the first of the next.

Most suffixes never travel. The bytes themselves mark an anchor near each start, so equal
stretches have equal anchors, and starts that share an anchor form a run. The first sort
holds a row per run: a digest of what all its stretches have in common, then one of
all they cover. It settles runs that have no partner and runs repeated whole. Only where
a repeat begins or ends within a run does the second sort compare single suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.llm.common import named, stored
from seisflow.llm.rolling import Rolling, mixed
from seisflow.llm.tokens import grouped

LENGTH = 400
#: Starts within 2**REACH bytes before an anchor may belong to it; an anchor is GRAM bytes.
REACH, GRAM = 7, 8
PIECE = 1 << 20
STEP, SIDE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
ROW = "first bigint, second bigint, doc bigint, low bigint, high bigint"
#: What a sorted row knows of its neighbours: the first key, or both, are the same.
LEFT_FIRST, LEFT_BOTH, RIGHT_FIRST, RIGHT_BOTH = 1, 2, 4, 8


def runs(data: np.ndarray, bounds: np.ndarray, rolling: Rolling, length: int) -> tuple[np.ndarray, ...]:
    """(first key, second key, text, low, high) of each run of starts; texts end at ``bounds``."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = rolling.sums(data)
    at = np.arange(len(data) - GRAM + 1)
    least = (rolling.stretches(sums, at, at + GRAM) >> np.uint64(32)).astype(np.uint32)
    place = at.astype(np.int32)
    for k in range(REACH):
        one, other = slice(None, -(1 << k)), slice(1 << k, None)
        later = least[other] < least[one]
        least, place = np.where(later, least[other], least[one]), np.where(later, place[other], place[one])
    place = place[:n].astype(np.int64)
    text = np.repeat(np.arange(len(bounds)), np.diff(bounds, prepend=0))[:n]
    inside = np.arange(n) + length <= bounds[text]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    low = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    high, anchor = np.flatnonzero(last), place[low]
    common = rolling.stretches(sums, anchor, anchor + length - (1 << REACH) + 1)
    whole = mixed(rolling.stretches(sums, low, high + length)
                  + (anchor - low).astype(np.uint64) * STEP + (anchor - high).astype(np.uint64) * SIDE)
    return common.view(np.int64), whole.view(np.int64), text[low], low, high


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts under a key; rows that agree in id and text share it."""
    return docs.select(named(doc_id).alias("doc_id"), F.coalesce(named(text), F.lit("")).alias("text")).select(
        F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        rolling = Rolling()
        for batch in batches:
            keys, pieces = batch.column("doc").to_numpy(), []
            for row, text in enumerate(batch.column("text").to_pylist()):
                whole = text.encode()
                if len(whole) >= length:
                    pieces += [(row, at, whole[at:at + PIECE + length - 1])
                               for at in range(0, len(whole) - length + 1, PIECE)]
            for some in grouped(pieces, [len(p[2]) for p in pieces], PIECE):
                bounds = np.cumsum([len(p[2]) for p in some])
                first, second, of, low, high = runs(
                    np.frombuffer(b"".join(p[2] for p in some), np.uint8), bounds, rolling, length)
                shift = np.array([p[1] for p in some]) - np.concatenate([[0], bounds[:-1]])
                doc = keys[np.array([p[0] for p in some])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (first, second, doc[of], low + shift[of], high + shift[of])],
                    ["first", "second", "doc", "low", "high"])

    return texts.select("doc", "text").mapInArrow(run, ROW)


def _single_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Each start of the listed runs: its leading bytes and a digest of its whole stretch."""
    def run(batches):
        rolling = Rolling()
        for batch in batches:
            found = []
            for doc, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "runs"))):
                whole, listed = text.encode(), sorted({(r["low"], r["high"]) for r in listed})
                for some in grouped(listed, [b - a for (a, _), (b, _) in zip(listed, listed[1:] + listed[-1:])], PIECE):
                    begin, end = some[0][0], some[-1][1] + length
                    data = np.frombuffer(whole, np.uint8, end - begin, begin)
                    at = np.concatenate([np.arange(low, high + 1) for low, high in some]) - begin
                    lead = np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">i8").ravel()
                    found.append((lead, rolling.stretches(rolling.sums(data), at, at + length).view(np.int64),
                                  np.full(len(at), doc), at + begin))
            if found:
                lead, digest, doc, start = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (lead.astype(np.int64), digest, doc, start, start)],
                    ["first", "second", "doc", "low", "high"])

    return texts.mapInArrow(run, ROW)


def _compared(rows: DataFrame) -> DataFrame:
    """(doc, low, high, known) of the rows that share a key with a neighbour in sorted order."""
    order = ["first", "second", "doc", "low"]
    fields = [f.split()[0] for f in ROW.split(", ")]

    def neighbours(batches):
        part, held, begun = TaskContext.get().partitionId(), None, False

        def found(table, known, edge):
            keep = (known > 0) | (edge > 0)
            return pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (*table, known, np.full(len(known), part), edge)],
                [*fields, "known", "part", "edge"])

        for batch in batches:
            table = [batch.column(f).to_numpy() for f in fields]
            if not len(table[0]):
                continue
            if held:
                table = [np.concatenate([a, b]) for a, b in zip(held[0], table)]
            first = table[0][1:] == table[0][:-1]
            both = first & (table[1][1:] == table[1][:-1])
            known = np.zeros(len(table[0]), np.int64)
            known[1:] |= first * LEFT_FIRST | both * LEFT_BOTH
            known[:-1] |= first * RIGHT_FIRST | both * RIGHT_BOTH
            edge = np.zeros(len(known), np.int64)
            if held:
                known[0] |= held[1]
                edge[0] = held[2]
            elif not begun:
                edge[0], begun = 1, True
            held = [x[-1:] for x in table], known[-1], edge[-1]
            yield found([x[:-1] for x in table], known[:-1], edge[:-1])
        if held:
            yield found(held[0], np.array([held[1]]), np.array([held[2] | 2]))

    out = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        neighbours, f"{ROW}, known bigint, part bigint, edge bigint"), "neighbours")
    # Two rows a range at most: its first and its last.
    edges = sorted((r.asDict() for r in out.where("edge > 0").collect()), key=lambda r: (r["part"], r["edge"] == 2))
    for one, other in zip(edges, edges[1:]):
        if one["part"] != other["part"] and one["first"] == other["first"]:
            both = one["second"] == other["second"]
            one["known"] |= RIGHT_FIRST | both * RIGHT_BOTH
            other["known"] |= LEFT_FIRST | both * LEFT_BOTH
    columns = ["doc", "low", "high", "known"]
    mended = out.sparkSession.createDataFrame(
        [tuple(r[c] for c in columns) for r in edges],
        T.StructType([T.StructField(c, T.LongType()) for c in columns]))
    return out.where("edge = 0").select(*columns).union(mended)


def _has(bits: int):
    return F.col("known").bitwiseAND(bits) > 0


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """(doc, low, high): starts, both ends included, of stretches that stand elsewhere too."""
    found = _compared(_all_runs(texts, length))
    settled = found.where(_has(LEFT_BOTH | RIGHT_BOTH)).select("doc", "low", "high")
    # One run of each kind stands for its equals where kinds meet.
    partly = (found.where((_has(LEFT_FIRST) & ~_has(LEFT_BOTH)) | (_has(RIGHT_FIRST) & ~_has(RIGHT_BOTH)))
              .groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    single = _compared(_single_suffixes(
        texts.select("doc", "text").join(partly, "doc").dropDuplicates(["doc"]), length))
    return settled.union(single.where(_has(LEFT_BOTH | RIGHT_BOTH)).select("doc", "low", "high"))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a stretch of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place in any document, the same one included; stretches never
    cross documents. Returns per row of ``docs``: doc_id, kept (the remaining bytes), n_bytes,
    n_removed and n_spans (maximal cut runs). A null text counts as empty. Rows that
    repeat each other are copies, and both lose what they share.
    """
    if length < (1 << REACH) + GRAM:
        raise ValueError(f"length must be {(1 << REACH) + GRAM} or more")
    texts = _texts(docs, doc_id, text)
    spans = repeated_starts(texts, length).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                whole, parts, at, count = text.encode(), [], 0, 0
                for low, high in sorted((r["low"], r["high"] + length) for r in listed or ()):
                    if low > at or not count:
                        parts.append(whole[at:low])
                        count += 1
                    at = max(at, high)
                kept.append(b"".join([*parts, whole[at:]]))
                removed.append(len(whole) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    return texts.join(spans, "doc", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
