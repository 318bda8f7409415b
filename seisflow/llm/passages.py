"""Remove passages that an earlier document holds, by compacting a de Bruijn graph of words.

Every window of ``length`` consecutive words is an edge of the graph: it leads from its first
words to its last ones, and a document is a path. A passage that several documents hold is a
path they share, which has no branch but where one of them begins, ends or differs.

Neighbouring edges are compacted where they are made. Words within a window mark an anchor,
so equal windows have equal anchors, and the edges around one anchor travel as one row: a
digest of the words that all of them hold (``core``) and one of all their words (``whole``).
Sorted, equal paths stand side by side, and all but the first are repeats. A core with
several different paths is a branch; a join finds those, and only there single edges are
made from the text and compared. Coordinates (document, first word) decide which
occurrence is the earliest, and say which words go.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import SPACES, named, stored
from seisflow.llm.rolling import Rolling
from seisflow.llm.tokens import grouped

LENGTH = 20
#: An anchor begins at one of a window's first ``REACH`` words and is ``GRAM`` words long.
REACH, GRAM = 12, 2
#: Bytes, or words, that are digested at once.
PIECE = 1 << 20
#: Longer words are digested one by one.
LONG_WORD = 64
SPACE = np.isin(np.arange(256), list(SPACES.encode()))
GAP = re.compile(b"[" + SPACES.encode() + b"]+")
PLACE = ["id", "body", "low", "high"]
#: A path equal to one before it; the first of a kind whose core other rows share.
LATER, FIRST = 2, 1


def _digest(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def _word_begins(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` begins and ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[np.frombuffer(data, np.uint8)]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def hashed_words(texts: list[bytes], rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of ``texts``, and the number of words up to each text's end."""
    data, at, hashes, begun = b"\n".join(texts), 0, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while at < len(data):
        gap = GAP.search(data, at + PIECE)
        end = gap.start() if gap else len(data)
        piece = data[at:min(end, at + 2 * PIECE)]
        begins, ends = _word_begins(piece)
        found = rolling.stretches(rolling.sums(np.frombuffer(piece, np.uint8)), begins, ends)
        for i in np.flatnonzero(ends - begins > LONG_WORD):
            # The last word of a piece may go on behind it.
            stop = end if ends[i] == len(piece) else at + ends[i]
            found[i] = _digest(data[at + begins[i]:stop])
        hashes.append(found)
        begun.append(begins + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begun), np.cumsum([len(t) + 1 for t in texts]))


def _summed(words: np.ndarray, rolling: Rolling) -> np.ndarray:
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * rolling.up[:len(words)], out=sums[1:])
    return sums


def compact_paths(words: np.ndarray, bounds: np.ndarray, rolling: Rolling, length: int) -> tuple[np.ndarray, ...]:
    """(core, whole, text, low, high): the windows low to high, which have one anchor."""
    n = len(words) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, at = _summed(words, rolling), np.arange(len(words) - GRAM + 1)
    least, place, span = rolling.stretches(sums, at, at + GRAM), at, 1
    while span < REACH:
        step = min(span, REACH - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    place, start = place[:n], np.arange(n)
    text = np.searchsorted(bounds, start, side="right")
    inside = start + length <= bounds[text]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    low, high = np.flatnonzero(new), np.flatnonzero(last)
    core = rolling.stretches(sums, place[low], place[low] + length - REACH + 1)
    return core, rolling.stretches(sums, low, high + length), text[low], low, high


def _rows(docs: DataFrame) -> str:
    return f"core bigint, whole bigint, id {docs.schema['id'].dataType.simpleString()}, body int, low int, high int"


def _all_paths(texts: DataFrame, length: int) -> DataFrame:
    def run(batches):
        rolling = Rolling(room=PIECE * 2)
        for batch in batches:
            whole = [t.encode() for t in batch.column("text").to_pylist()]
            begin = 0
            for some in grouped(whole, [len(t) + 1 for t in whole], PIECE):
                words, bounds = hashed_words(some, rolling)
                for at in range(0, max(len(words) - length + 1, 0), PIECE):
                    core, digest, text, low, high = compact_paths(
                        words[at:at + PIECE + length - 1], np.append(bounds - at, np.iinfo(np.int64).max), rolling, length)
                    shift = at - np.concatenate([[0], bounds[:-1]])[text]
                    of = pa.array(text + begin)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(core.view(np.int64)), pa.array(digest.view(np.int64)), batch.column("id").take(of),
                         batch.column("body").take(of), pa.array((low + shift).astype(np.int32)),
                         pa.array((high + shift).astype(np.int32))], ["core", "whole", *PLACE])
                begin += len(some)

    return texts.select("id", "body", "text").mapInArrow(run, _rows(texts))


def _single_edges(texts: DataFrame, length: int) -> DataFrame:
    """One row for each window of the listed paths."""
    def run(batches):
        rolling, other = Rolling(room=PIECE * 2), Rolling(seed=2, room=PIECE * 2)

        def made(batch, found):
            first, second, row, start = map(np.concatenate, zip(*found))
            of, start = pa.array(row), pa.array(start.astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(first), pa.array(second), batch.column("id").take(of), batch.column("body").take(of),
                 start, start], ["core", "whole", *PLACE])

        for batch in batches:
            found, n = [], 0
            for row, (text, listed) in enumerate(zip(batch.column("text").to_pylist(),
                                                     batch.column("paths").to_pylist())):
                words, _ = hashed_words([text.encode()], rolling)
                listed = sorted({(p["low"], p["high"]) for p in listed})
                for some in grouped(listed, [b - a for (a, _), (b, _) in zip(listed, listed[1:] + listed[-1:])], PIECE):
                    begin, end = some[0][0], some[-1][1] + length
                    at = np.concatenate([np.arange(low, high + 1) for low, high in some]) - begin
                    found.append((*(h.stretches(_summed(words[begin:end], h), at, at + length).view(np.int64)
                                    for h in (rolling, other)), np.full(len(at), row), at + begin))
                    n += len(at)
                    if n > PIECE:
                        yield made(batch, found)
                        found, n = [], 0
            if found:
                yield made(batch, found)

    return texts.mapInArrow(run, _rows(texts))


def _same(column: pa.Array) -> np.ndarray:
    """Whether each value but the first equals the one before it; nulls are equal."""
    one, other = column[1:], column[:-1]
    both = pc.and_(pc.is_null(one), pc.is_null(other))
    return pc.or_(pc.fill_null(pc.equal(one, other), False), both).to_numpy(zero_copy_only=False)


def _compared(rows: DataFrame) -> DataFrame:
    """Rows that equal an earlier one (``LATER``), and the first of each kind of a shared core."""
    order = ["core", "whole", F.asc_nulls_last("id"), "body", "low"]
    schema = _rows(rows)

    def neighbours(batches):
        part, rest, later, touched, edge = TaskContext.get().partitionId(), None, False, False, 1

        def found(batch, kind, edge):
            keep = pa.array((kind > 0) | (edge > 0))
            plain = pa.array((kind == LATER) & (edge == 0))
            columns = {c: batch.column(c) for c in batch.schema.names}
            for key in ("core", "whole"):  # not needed again
                columns[key] = pc.if_else(plain, 0, columns[key])
            columns |= {"kind": pa.array(kind.astype(np.int32)), "edge": pa.array(edge.astype(np.int32)),
                        "part": pa.array(np.full(len(kind), part, np.int32))}
            return pa.RecordBatch.from_pydict(columns).filter(keep)

        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows > 1:  # rows that repeat an id and its text are one document
                again = np.logical_and.reduce([_same(batch.column(c)) for c in ("core", "whole", *PLACE[:3])])
                batch = batch.filter(pa.array(np.append(True, ~again)))
            if not batch.num_rows:
                continue
            core, whole = (batch.column(c).to_numpy() for c in ("core", "whole"))
            near = core[1:] == core[:-1]
            equal = np.append(later, near & (whole[1:] == whole[:-1]))
            touches = np.append(touched, near)
            kind = np.where(equal, LATER, np.where(touches | np.append(near, False), FIRST, 0))
            edges = np.zeros(len(kind), np.int64)
            edges[0] = edge
            yield found(batch[:-1], kind[:-1], edges[:-1])
            rest, later, touched, edge = batch[-1:], equal[-1], touches[-1], edges[-1]
        if rest is not None:
            yield found(rest, np.array([LATER if later else FIRST if touched else 0]), np.array([edge | 2]))

    out = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        neighbours, f"{schema}, kind int, edge int, part int"), "paths")
    # Two rows a range at most: its first and its last.
    edges = sorted((r.asDict() for r in out.where("edge > 0").collect()), key=lambda r: (r["part"], r["edge"] == 2))
    for one, other in zip(edges, edges[1:]):
        if one["part"] != other["part"] and one["core"] == other["core"]:
            one["kind"] = one["kind"] or FIRST
            other["kind"] = LATER if one["whole"] == other["whole"] else other["kind"] or FIRST
    mended = out.sparkSession.createDataFrame([tuple(r.values()) for r in edges], out.schema)
    return out.where("edge = 0").union(mended).where("kind > 0").select("core", *PLACE, "kind")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(id, body, low, high): first and last of neighbouring windows that stand earlier too."""
    found = _compared(_all_paths(texts, length))
    firsts = found.where(F.col("kind") == FIRST)
    branches = firsts.groupBy("core").count().where("count > 1").select("core")
    paths = (firsts.join(branches, "core").groupBy("id", "body")
             .agg(F.collect_list(F.struct("low", "high")).alias("paths")))
    single = _compared(_single_edges(_with(texts, paths, "inner").select("id", "body", "text", "paths"), length))
    return found.union(single).where(F.col("kind") == LATER).select(*PLACE)


def _with(texts: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """``texts`` with what ``more`` has for the same id and text; null ids meet."""
    more = more.withColumnsRenamed({"id": "its_id", "body": "its_body"})
    return texts.join(more, F.col("id").eqNullSafe(F.col("its_id")) & (F.col("body") == F.col("its_body")), how)


def _kept(whole: bytes, listed: list[dict], length: int) -> tuple[bytes, int, list[dict]]:
    """Words outside the listed windows, joined by one space; the number of all words; what went."""
    if not listed:
        kept = GAP.sub(b" ", whole).strip(b" ")
        return kept, kept.count(b" ") + (kept != b""), []
    begins, ends = _word_begins(whole)
    gone = []
    for low, high in sorted((r["low"], r["high"] + length) for r in listed):
        if gone and low <= gone[-1]["end"]:
            gone[-1]["end"] = max(gone[-1]["end"], high)
        else:
            gone.append({"begin": low, "end": high})
    edges = [0, *(x for span in gone for x in span.values()), len(begins)]
    parts = [GAP.sub(b" ", whole[begins[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2]) if a < b]
    return b" ".join(parts), len(begins), gone


def drop_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                           length: int = LENGTH) -> DataFrame:
    """Drop every word covered by a window of ``length`` words that also starts earlier.

    Earlier is a smaller id, or an earlier word of the same document. Windows never cross
    documents and are judged on the texts as given. Words are what white space
    separates, compared exactly. Returns per row of ``docs``: doc_id, kept (its other
    words, joined by one space), n_words, n_removed and spans (begin and end of each removed
    stretch, counted in words).

    A null text has no words. A null id comes after all others. Rows that repeat an id are
    ordered by a hash of their texts; those with equal texts too are one document and lose
    the same words. Other columns don't matter and are left out.
    """
    if length < REACH + GRAM:
        raise ValueError(f"length must be {REACH + GRAM} or more")
    texts = docs.select(named(doc_id).alias("id"), F.coalesce(named(text), F.lit("")).alias("text")).select(
        "id", F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int").alias("body"), "text")
    gone = repeated_windows(texts, length).groupBy("id", "body").agg(
        F.collect_list(F.struct("low", "high")).alias("windows"))

    def cut(batches):
        for batch in batches:
            done = [_kept(t.encode(), w, length) for t, w in zip(
                batch.column("text").to_pylist(), batch.column("windows").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([d[0].decode() for d in done], pa.string()),
                 pa.array([d[1] for d in done], pa.int64()),
                 pa.array([sum(s["end"] - s["begin"] for s in d[2]) for d in done], pa.int64()),
                 pa.array([d[2] for d in done], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "kept", "n_words", "n_removed", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    return _with(texts, gone, "left").select("id", "text", "windows").mapInArrow(
        cut, f"doc_id {kind}, kept string, n_words bigint, n_removed bigint, spans array<struct<begin:bigint,end:bigint>>")
