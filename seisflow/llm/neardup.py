"""Near-duplicate documents by BagMinHash over multisets of word shingles.

Each (shingle, weight interval) pair is a Poisson process over time whose points also carry
a weight and a signature place. A document sees the points up to its own count of the
shingle; the earliest time at each place is the signature, so two documents agree at a place
with the probability of their weighted Jaccard similarity. Intervals double in width: a
shingle repeated a thousand times costs ten processes. Processes stop once they are later
than the latest earliest time.

Bands of the signature gather candidates. In a bucket every member meets the most typical
one, not each other. Where that leaves a bucket in several classes, its members meet others
with which they share one of their rarest shingles: a text too far from the typical one has
rare shingles of its own, and every link needs some of them. No link is lost by this, and a
large group costs pairs in proportion to its size. Candidates are verified on their whole
multisets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.llm.common import named, only, stored
from seisflow.llm.components import components
from seisflow.llm.rolling import Rolling, mixed
from seisflow.llm.tokens import grouped

BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
BATCH_CHARS = 1_000_000
STEP, SIDE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def shingles(texts: list[str], rolling: Rolling, words: int) -> tuple[np.ndarray, ...]:
    """(document, shingle hash, count) of all distinct shingles of lower-cased texts.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    parts = [t.lower().encode() for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    if not len(data):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    begins, ends = edge[::2], edge[1::2]
    known = rolling.stretches(rolling.sums(data), begins, ends)
    of = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), begins, "right")
    n = np.bincount(of, minlength=len(texts))
    first = np.cumsum(n) - n
    hashes = np.zeros(len(known), np.uint64)
    place = np.arange(len(known)) - first[of]
    for k in range(words):
        inside = place + k < n[of]
        hashes[inside] = mixed(hashes[inside] * STEP + known[np.flatnonzero(inside) + k])
    whole = (place + words <= n[of]) | (place == 0)
    of, hashes = of[whole], hashes[whole]
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])[:len(of)])
    return of[new], hashes[new], np.diff(np.append(new, len(of)))


def signatures(of: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The earliest time at each place, for ``n`` documents: a matrix of n rows."""
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))), 0).astype(np.int64) + 1
    which = np.repeat(np.arange(len(of)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    doc, weight = of[which], counts[which]
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    state = mixed(hashes[which] + level.astype(np.uint64) * SIDE)
    time, out = np.zeros(len(doc)), np.full((n, PLACES), np.inf)
    while len(doc):
        state = state + STEP
        drawn = mixed(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width
        late = time < out.max(axis=1)[doc]
        doc, weight, low, width, state, time, drawn = (
            x[late] for x in (doc, weight, low, width, state, time, drawn))
        more = mixed(drawn ^ SIDE)
        height = low + width * (more >> np.uint64(32)).astype(np.float64) * 2.0**-32
        seen = height < weight
        place = ((more & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out.reshape(-1), (doc * PLACES + place)[seen], time[seen])
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    bits = signature.view(np.uint64).reshape(-1, BANDS, ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * SIDE, bits.shape[:2])
    for k in range(ROWS):
        out = mixed(out * STEP + bits[:, :, k])
    return out.astype(np.int64)


def _batches(batch, column: str = "text"):
    texts = batch.column(column).to_pylist()
    return grouped(list(enumerate(texts)), list(map(len, texts)), BATCH_CHARS)


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """(id, bands) of each text; texts without words have no bands."""
    def run(batches):
        rolling = Rolling()
        for batch in batches:
            for some in _batches(batch):
                of, hashes, counts = shingles([t for _, t in some], rolling, words)
                bands = band_hashes(signatures(of, hashes, counts, len(some)) if len(of)
                                    else np.zeros((len(some), PLACES)))
                full = np.flatnonzero(np.bincount(of, minlength=len(some)))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array([some[k][0] for k in full], pa.int64())),
                    "bands": pa.array(list(bands[full]), pa.list_(pa.int64()))})

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, bands array<bigint>")


def _multisets(texts: DataFrame, words: int) -> DataFrame:
    """(id, n, bag): a text's shingle count and its sorted hashes, the k-th repeat hashed anew."""
    def run(batches):
        rolling = Rolling()
        for batch in batches:
            for some in _batches(batch):
                of, hashes, counts = shingles([t for _, t in some], rolling, words)
                which = np.repeat(np.arange(len(of)), counts)
                repeat = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
                items = (mixed(hashes[which] + repeat.astype(np.uint64)) >> np.uint64(24)).astype("<u8")
                cuts = np.searchsorted(of[which], np.arange(len(some) + 1))
                bags = [np.sort(items[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array([at for at, _ in some], pa.int64())),
                    "n": pa.array([len(b) for b in bags], pa.int64()),
                    "bag": pa.array([b.view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for b in bags], pa.binary())})

    return texts.mapInArrow(
        run, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, bag binary")


def _unpacked(bag: bytes) -> np.ndarray:
    out = np.zeros((len(bag) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(bag, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


@F.pandas_udf(T.DoubleType())
def similarity(one, other):
    """Weighted Jaccard similarity of two multisets."""
    def alike(a, b):
        both = len(np.intersect1d(_unpacked(a), _unpacked(b), assume_unique=True))
        return both / max(1, len(a) // 5 + len(b) // 5 - both)

    return one.combine(other, alike).astype(float)


def _linked(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Those (a, b) of ``pairs`` whose multisets are alike enough."""
    one = bags.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("bag").alias("bag_a"))
    other = bags.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("bag").alias("bag_b"))
    return (pairs.join(one.select("a", "n_a"), "a").join(other.select("b", "n_b"), "b")
            .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least).select("a", "b")
            .join(one, "a").join(other, "b")
            .where(similarity("bag_a", "bag_b") >= least).select("a", "b"))


def _typical(entries: DataFrame) -> DataFrame:
    """(bucket, center): the member that shares its buckets with most others."""
    met = entries.groupBy("id").agg(F.sum("size").alias("met"))
    return entries.join(met, "id").groupBy("bucket").agg(
        F.max(F.struct("met", "id")).getField("id").alias("center"))


def _rarest(bags: DataFrame, active: DataFrame, least: float) -> DataFrame:
    """(item, id, component, n, left) for the shingles of which any link of a text needs one.

    Shingles stand in order of the texts that hold them, rarest first; ``left`` counts those
    from this one on. Two linked texts first agree where both still have enough left.
    """
    def items(batches):
        for batch in batches:
            own = [_unpacked(bag).astype(np.int64) for bag in batch.column("bag").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))),
                 pa.array(np.concatenate(own) if own else np.zeros(0, np.int64))], ["id", "item"])

    own = bags.join(active, "id")
    rows = own.select("id", "bag").mapInArrow(
        items, f"id {bags.schema['id'].dataType.simpleString()}, item bigint")
    frequent = stored(rows.groupBy("item").agg(F.count("*").alias("held")).where("held > 1"), "frequent-shingles")
    ranked = rows.join(frequent, "item").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("held", "item"))).alias("ranked"))
    return (own.select("id", "component", "n").join(ranked, "id")
            .withColumn("needed", F.floor(F.size("ranked") - F.col("n") * least + 1e-6).cast("int") + 1)
            .where("needed > 0")
            .select("id", "component", "n", F.size("ranked").alias("shared"),
                    F.posexplode(F.slice("ranked", 1, F.col("needed"))).alias("at", "shingle"))
            .select("shingle.item", "id", "component", "n", (F.col("shared") - F.col("at")).alias("left")))


def _rare_pairs(rarest: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) across components that may be linked, by the shingles of ``_rarest``."""
    sizes = rarest.groupBy("item", "component").agg(F.count("*").alias("size"))
    mains = sizes.groupBy("item").agg(
        F.count("*").alias("parts"), F.max(F.struct("size", "component")).getField("component").alias("main")
    ).where("parts > 1").select("item", "main")
    every = stored(rarest.join(mains, "item"), "rare-shingles")
    # Of two components one at least isn't the largest, so its members look for the others.
    others = every.where("component <> main").select(
        "item", F.col("id").alias("a"), F.col("component").alias("own"), F.col("n").alias("n_a"),
        F.col("left").alias("left_a"))
    enough = F.least("left", "left_a") * (1 + least) >= (F.col("n") + F.col("n_a")) * least - 1e-6
    met = every.join(others, "item").where(enough & F.expr("component <> own and (component = main or a < id)"))
    return met.select(F.least("id", "a").alias("a"), F.greatest("id", "a").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    words: int = 5, least: float = 0.8) -> DataFrame:
    """The class of every document: (doc_id, class_id), class_id being its smallest doc_id.

    Documents belong together if their texts are equal or a chain of links joins them; a
    link is a multiset similarity of ``least`` or more over shingles of ``words`` words.
    Null texts count as empty, and all empty texts are equal. Rows that repeat an id are
    one document. Rows with a null id get a null class and join nothing.
    """
    texts = docs.select(named(doc_id).alias("id"), F.coalesce(named(text), F.lit("")).alias("text"))
    members = stored(texts.select("id", F.xxhash64("text").alias("h1"),
                                  F.xxhash64(F.lit("text"), "text").alias("h2")), "text-hashes")
    firsts = members.where("id is not null").groupBy("h1", "h2").agg(F.min("id").alias("first"))
    members = stored(members.where("id is not null").join(firsts, ["h1", "h2"]).select("id", "first"), "copies")
    sketches = _sketches(texts.where("id is not null"), words)
    entries = stored(sketches.join(members.select("first").distinct().withColumnRenamed("first", "id"), "id")
                     .select("id", F.explode("bands").alias("bucket")).distinct(), "buckets")
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = stored(entries.join(crowded, "bucket"), "shared-buckets")
    involved = entries.select("id").distinct()
    bags = stored(_multisets(only(texts, involved), words).dropDuplicates(["id"]), "multisets")

    entries = stored(entries.join(_typical(entries), "bucket").where("id <> center"), "centers")
    pairs = entries.select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")).distinct()
    found = stored(_linked(pairs, bags, least), "near-links")
    labelled = stored(entries.join(components(found), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")), "components")
    unsettled = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    active = stored(labelled.join(unsettled, "bucket").select("id", "component").distinct(), "unsettled")
    rare = stored(_linked(_rare_pairs(_rarest(bags, active, least), least), bags, least), "rare-links")

    links = (members.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
             .union(found).union(rare))
    classes = components(links)
    return (texts.select("id").join(classes, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id")))
