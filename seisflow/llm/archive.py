"""Token files: ids of whole documents, coded with a static range asymmetric numeral system.

A file row is a segment of whole documents. All its blocks share one frequency table. A
block is cut into steps of ``lanes`` ids; each lane is a coder of its own, so a step is a few
vector operations. Checkpoints hold the lanes' states and the place in the stream, and any
stretch between two checkpoints decodes alone. Checksums cover each block's ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import named
from seisflow.llm.tokens import TextEncoder, grouped, shared_tokenizer

#: Frequencies of a table sum to 2**SCALE; states lie from 2**31 up to 2**63.
SCALE = 20
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
SEGMENT_IDS, BLOCK_IDS, MOST_LANES, CHECKPOINT_STEPS = 1 << 20, 1 << 18, 1024, 128
TEXT_CHARS = 2_000_000

BLOCK = pa.struct([("n_ids", pa.int64()), ("lanes", pa.int32()), ("ids_crc32", pa.int64()),
                   ("steps", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())),
                   ("states", pa.binary()), ("stream", pa.binary())])
BLOCK_DDL = ("struct<n_ids: bigint, lanes: int, ids_crc32: bigint, steps: array<bigint>,"
             " places: array<bigint>, states: binary, stream: binary>")


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 in proportion to ``counts`` that sum to 2**SCALE."""
    whole = 1 << SCALE
    if len(counts) > whole:
        raise ValueError(f"more than {whole} different ids in a segment")
    out = np.maximum(1, counts.astype(np.float64) * (whole / counts.sum())).astype(np.int64)
    over = int(out.sum()) - whole
    for at in np.argsort(-out, kind="stable"):
        if over <= 0:
            break
        less = min(over, int(out[at]) - 1, max(1, int(out[at]) >> 4))
        out[at] -= less
        over -= less
    if over > 0:
        return scaled(out)
    out[np.argmax(out)] -= over
    return out


def encode_block(symbols: np.ndarray, freqs: np.ndarray, starts: np.ndarray) -> dict:
    """Code ``symbols`` (places in the table) as interleaved lanes."""
    lanes = 1 << min(MOST_LANES.bit_length() - 1, max(0, len(symbols).bit_length() - 7))
    steps = -(-len(symbols) // lanes)
    padded = np.zeros(steps * lanes, np.int64)
    padded[:len(symbols)] = symbols
    padded = padded.reshape(steps, lanes)
    state, parts, marks, emitted = np.full(lanes, LOW), [], [], 0
    for step in range(steps - 1, -1, -1):
        freq = freqs[padded[step]]
        full = state >= freq << np.uint64(63 - SCALE)
        out = state[full]
        if len(out):
            parts.append(out.astype(np.uint32))
            emitted += len(out)
            state[full] = out >> HALF
        times = state // freq
        state = (times << np.uint64(SCALE)) + (state - times * freq) + starts[padded[step]]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, emitted, state.copy()))
    marks.reverse()
    stream = np.concatenate(parts[::-1]) if parts else np.zeros(0, np.uint32)
    return {"n_ids": len(symbols), "lanes": lanes, "steps": [m[0] for m in marks],
            "places": [emitted - m[1] for m in marks],
            "states": np.concatenate([m[2] for m in marks]).astype("<u8").tobytes(),
            "stream": stream.astype("<u4").tobytes()}


def decode_stretch(block: dict, checkpoint: int, freqs: np.ndarray, starts: np.ndarray,
                   slots: np.ndarray) -> np.ndarray:
    """The symbols from one checkpoint to the next, read without any other stretch."""
    lanes, marks = block["lanes"], block["steps"]
    first = marks[checkpoint]
    last = marks[checkpoint + 1] if checkpoint + 1 < len(marks) else -(-block["n_ids"] // lanes)
    stream = np.frombuffer(block["stream"], "<u4")
    place = block["places"][checkpoint]
    state = np.frombuffer(block["states"], "<u8")[checkpoint * lanes:(checkpoint + 1) * lanes]
    state = state.astype(np.uint64)
    out = np.empty((last - first, lanes), np.int64)
    for row in out:
        slot = state & np.uint64((1 << SCALE) - 1)
        row[:] = symbol = slots[slot.astype(np.int64)]
        state = freqs[symbol] * (state >> np.uint64(SCALE)) + slot - starts[symbol]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << HALF | stream[place:place + len(low)]
        place += len(low)
    return out.ravel()[:block["n_ids"] - first * lanes]


def encode_segment(ids: np.ndarray) -> dict:
    """One frequency table and the blocks that share it."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    places, counts = np.cumsum(counts > 0) - 1, counts[used]
    symbols = places[ids]
    freqs = scaled(counts) if len(used) else counts
    starts = (np.cumsum(freqs) - freqs).astype(np.uint64)
    table = zlib.compress(np.concatenate([np.diff(used, prepend=0), freqs]).astype("<u4").tobytes())
    blocks = [encode_block(symbols[at:at + BLOCK_IDS], freqs.astype(np.uint64), starts)
              | {"ids_crc32": zlib.crc32(ids[at:at + BLOCK_IDS].astype("<u4").tobytes())}
              for at in range(0, len(ids), BLOCK_IDS)]
    return {"table": table, "blocks": blocks}


def decode_segment(table: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block doesn't match its checksum."""
    used, freqs = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, -1).astype(np.int64)
    used, slots = np.cumsum(used).astype("<u4"), np.repeat(np.arange(len(freqs)), freqs)
    starts, freqs = (np.cumsum(freqs) - freqs).astype(np.uint64), freqs.astype(np.uint64)
    out = []
    for block in blocks:
        ids = used[np.concatenate([decode_stretch(block, k, freqs, starts, slots)
                                   for k in range(len(block["steps"]))])]
        if zlib.crc32(ids.tobytes()) != block["ids_crc32"]:
            raise ValueError("a block of token ids doesn't match its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                      tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode all documents, in ascending order of their ids, to token files in ``folder``.

    A null text counts as empty; each document gets ``end_id`` after its own ids. Rows
    that repeat an id follow each other by text; null ids come first. ``tokenizer`` is
    the path of a tokenizer's JSON file. Each task tokenizes, counts and codes a range of
    ids in segments of bounded size, so the ids are never stored uncoded.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches):
        encoder, part, number = TextEncoder(*shared.value), TaskContext.get().partitionId(), 0
        keys, parts, held = [], [], 0

        def finished(key_type):
            out = encode_segment(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                "n_ids": pa.array([held], pa.int64()), "doc_ids": pa.array([keys], pa.list_(key_type)),
                "lengths": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                "table": pa.array([out["table"]], pa.binary()),
                "blocks": pa.array([out["blocks"]], pa.list_(BLOCK))})

        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = list(zip(batch.column("doc_id").to_pylist(), texts))
            for some in grouped(rows, list(map(len, texts)), TEXT_CHARS):
                for (key, _), ids in zip(some, encoder.encode([t for _, t in some])):
                    keys.append(key)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield finished(batch.column("doc_id").type)
                        keys, parts, held, number = [], [], 0, number + 1
            key_type = batch.column("doc_id").type
        if keys:
            yield finished(key_type)

    (docs.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, f"part int, segment int, n_ids bigint, doc_ids array<{kind}>,"
                           f" lengths array<bigint>, table binary, blocks array<{BLOCK_DDL}>")
     .write.option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), and ids.

    ids are little-endian unsigned 32-bit integers, with the end id. Segments decode
    independently; only their id counts are summed across files.
    """
    files = spark.read.parquet(folder)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = files.select("part", "segment", "n_ids").join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(
            before.partitionBy("part").orderBy("segment")), F.lit(0))).alias("start"))

    def documents(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at] for n in batch.schema.names}
                ids = decode_segment(row["table"].as_py(), row["blocks"].as_py()).tobytes()
                ends = np.cumsum(np.array(row["lengths"].as_py(), np.int64))
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "start": pa.array(begins + row["start"].as_py()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())})

    return (files.join(starts, ["part", "segment"])
            .select("start", "doc_ids", "lengths", "table", "blocks")
            .mapInArrow(documents, f"doc_id {kind}, start bigint, ids binary"))
