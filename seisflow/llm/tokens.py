"""Token ids of whole texts, with the ids of text pieces remembered between texts."""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Before a single space that a visible character follows, byte-level splitting always cuts.
CUT = re.compile(r"(?= \S)")
LOOSE = re.compile(r" (?!\S)")
#: A piece whose only space comes first: of its ids, only the first stands for a space.
WORD = re.compile(r" \S[^ ]*")
BATCH = 500
#: Pieces a process remembers by default (about 250 bytes each), and the longest it remembers.
ROOM, LONG = 1_000_000, 64


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """What ``TextEncoder`` needs, sent to each worker process once.

    ``path`` is a tokenizer's JSON file, by default byte_bpe_50k.json in $TOKENIZER_DIR; only
    the driver reads it. The empty dictionary is each process's own memory of pieces, which
    its later tasks find filled.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.sparkContext.broadcast((Tokenizer.from_file(path), {}))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, adding no special tokens.

    Byte-level tokenizers treat the text between two cuts (``CUT``) on its own, so each
    distinct piece goes through the tokenizer once and its ids are remembered, for up to
    ``room`` pieces. Texts that hold one of the tokenizer's added tokens, such as
    <|endoftext|>, go through it whole, as do all texts with other tokenizers.
    """

    def __init__(self, tokenizer: Tokenizer, known: dict[str, bytes], room: int = ROOM):
        self.tokenizer, self.known, self.room = tokenizer, known, room
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(tokenizer.to_str()) if "" not in known else None
        if parts and _cuts_at_spaces(parts):
            known[""] = b""
        self.piecewise = "" in known
        if self.piecewise:
            vocabulary = tokenizer.get_vocab()
            self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
            # Byte-level vocabularies write a space as this letter.
            self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of ``pieces``; words go through the tokenizer many at a time."""
        words, others = [], []
        for piece in pieces:
            (words if WORD.fullmatch(piece) else others).append(piece)
        for at in range(0, len(words), BATCH):
            some = words[at:at + BATCH]
            ids, = self._plain(["".join(some)])
            cuts = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(some, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        self.known.update(zip(others, [ids.tobytes() for ids in self._plain(others)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.piecewise:
            return [ids.tobytes() for ids in self._plain(texts)]
        whole = [at for at, text in enumerate(texts) if any(token in text for token in self.added)]
        if not whole:
            return self._by_pieces(texts)
        out = dict(zip(whole, [ids.tobytes() for ids in self._plain([texts[at] for at in whole])]))
        others = [at for at in range(len(texts)) if at not in out]
        out.update(zip(others, self._by_pieces([texts[at] for at in others])))
        return [out[at] for at in range(len(texts))]

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        known, pieces = self.known, list(map(_pieces, texts))
        if len(known) > self.room:
            known.clear()
            known[""] = b""
        new = set().union(*pieces).difference(known)
        self._learn(new)
        out = [b"".join(map(known.__getitem__, own)) for own in pieces]
        for piece in new:
            if len(piece) > LONG:
                del known[piece]
        return out


def _pieces(text: str) -> list[str]:
    """``text`` divided at ``CUT``."""
    if LOOSE.search(text):
        return CUT.split(text)
    first, *words = text.split(" ")
    return [first, *map(" ".__add__, words)]


def _cuts_at_spaces(parts: dict) -> bool:
    split = parts.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not parts.get("normalizer")
            and not any(" " in t["content"] for t in parts.get("added_tokens", [])))


def grouped(values: list, sizes: list[int], most: int):
    """Slices of ``values`` whose sizes sum to about ``most``, one value at least."""
    begin = total = 0
    for at, size in enumerate(sizes):
        if at > begin and total + size > most:
            yield values[begin:at]
            begin, total = at, 0
        total += size
    if begin < len(values):
        yield values[begin:]
