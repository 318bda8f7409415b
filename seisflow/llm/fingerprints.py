"""Document fingerprints: a Merkle tree over sections, paragraphs and clauses.

Clauses are cut where the bytes themselves say so, hence an edit changes only the clauses it
touches. A paragraph is a line; a section is a few paragraphs, also cut by content. A section's
digest is made of its paragraphs', the root of all sections', each with 128 bits. Roots test
equality; where they differ, only branches with differing digests need a look.

A fingerprint is text: the root, then ``/`` and each section as the start of its digest, ``:`` and its
paragraphs' clause digests (four characters each), separated by ``,``. Short texts add
``~`` and the digests of their words, very short ones those of their characters too.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seisflow.llm.common import named
from seisflow.llm.rolling import Rolling

#: Texts under so many bytes also carry the digests of their words, or of their characters.
SHORT, TINY = 1024, 48
STRETCH = 1 << 20
#: A clause ends at every seventh space or so, told by so many bytes of its line before it.
CONTEXT = 12


def _codes(hashes: np.ndarray) -> str:
    """Four characters for each hash."""
    return b64encode((hashes >> np.uint64(40)).astype(">u4").view(np.uint8)
                     .reshape(-1, 4)[:, 1:].tobytes()).decode()


def _digest(data) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def fingerprint(text: str | None, rolling: Rolling) -> str:
    """The fingerprint of a text; null counts as empty."""
    whole = (text or "").encode()
    sections, codes, paragraphs = [], [], []
    held: list[bytes] = []
    for at in range(0, len(whole), STRETCH):
        data = np.frombuffer(whole, np.uint8, min(STRETCH, len(whole) - at), at)
        sums, line = rolling.sums(data), data == 10
        spaces = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
        lines = np.concatenate([[0], np.flatnonzero(line) + 1])
        begin = lines[np.searchsorted(lines, spaces, "right") - 1]
        known = rolling.stretches(sums, np.maximum(spaces - CONTEXT, begin), spaces)
        ends = spaces[(known % np.uint64(7) == 0) | line[spaces]] + 1
        if not len(ends) or ends[-1] != len(data):
            ends = np.append(ends, len(data))
        hashes = rolling.stretches(sums, np.concatenate([[0], ends[:-1]]), ends)
        text_codes, begin = _codes(hashes), 0
        stops = np.flatnonzero(line[ends - 1]) + 1
        for stop in [*stops.tolist(), len(ends)]:
            if stop > begin:
                paragraphs.append(text_codes[4 * begin:4 * stop])
                held.append(_digest(data[ends[begin - 1] if begin else 0:ends[stop - 1]]))
                if hashes[stop - 1] % np.uint64(4) == 0:
                    sections.append(_digest(b"".join(held)))
                    codes.append(f"/{sections[-1][:6].hex()}:{','.join(paragraphs)}")
                    paragraphs, held = [], []
            begin = stop
    if held:
        sections.append(_digest(b"".join(held)))
        codes.append(f"/{sections[-1][:6].hex()}:{','.join(paragraphs)}")
    out = _digest(b"".join(sections) + len(whole).to_bytes(8, "little")).hex()
    out += "".join(codes)
    for most, parts in ((SHORT, str.split), (TINY, list)):
        if len(whole) < most:
            own = b"".join(hashlib.blake2b(x.encode(), digest_size=3).digest() for x in parts(text or ""))
            out += "~" + b64encode(own).decode()
    return out


def _leaves(fingerprint: str, level: int) -> Counter:
    own = fingerprint.split("~")[level]
    if level == 0:
        own = "".join(s.partition(":")[2] for s in own.split("/")[1:]).replace(",", "")
    return Counter(own[i:i + 4] for i in range(0, len(own), 4))


def likeness(one: str, other: str) -> float:
    """Share of leaves, 0 to 1, that two fingerprints have in common."""
    if one == other:
        return 1.0
    level = min(one.count("~"), other.count("~"))
    a, b = _leaves(one, level), _leaves(other, level)
    return (a & b).total() / max(a.total(), b.total(), 1)


def differing(one: str, other: str) -> list[tuple[int, int]]:
    """Where ``one`` differs: (section, paragraph) numbers whose branch ``other`` lacks."""
    if one.partition("/")[0] == other.partition("/")[0]:
        return []
    theirs = other.split("~")[0].split("/")[1:]
    known = {s.partition(":")[0] for s in theirs}
    paragraphs = {p for s in theirs for p in s.partition(":")[2].split(",")}
    return [(i, j) for i, s in enumerate(one.split("~")[0].split("/")[1:])
            if s.partition(":")[0] not in known
            for j, p in enumerate(s.partition(":")[2].split(",")) if p not in paragraphs]


def fingerprint_texts(frame: DataFrame, text: str, against: tuple[str, ...] = ()) -> DataFrame:
    """Replace text columns with their fingerprints.

    ``text`` and each column of ``against`` become ``<column>_fingerprint``; each of
    ``against`` also gets ``<column>_likeness`` to ``text``. Other columns stay as they are. Null
    and empty texts have the same fingerprint. Runs within the scan's tasks, without a shuffle.
    """
    texts = [text, *against]
    rest = [f for f in frame.schema.fields if f.name not in texts]
    schema = T.StructType([*rest, *[T.StructField(f"{c}_fingerprint", T.StringType()) for c in texts],
                           *[T.StructField(f"{c}_likeness", T.DoubleType()) for c in against]])

    def run(batches):
        rolling = Rolling()
        for batch in batches:
            prints = [[fingerprint(t, rolling) for t in batch.column(c).to_pylist()] for c in texts]
            like = [list(map(likeness, prints[0], own)) for own in prints[1:]]
            columns = [batch.column(f.name) for f in rest]
            columns += [pa.array(x, pa.string()) for x in prints] + [pa.array(x, pa.float64()) for x in like]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return frame.select(*[named(f.name) for f in rest], *map(named, texts)).mapInArrow(run, schema)
