"""Text quality as perplexity under an interpolated modified Kneser-Ney model of word pairs.

The model predicts a word from the one before it. Words are hashed to ``SYMBOLS`` symbols; the
pairs of all trusted text are counted in a table that is spread over the cluster and grows
with that text. What a text's pairs add to its score is joined from there, but for the most
frequent pairs, which every task holds. Documents whose perplexity lies above their language's
quantile of trusted text, with some slack, are marked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import FILTER_BITS, named, only, stored
from seisflow.llm.passages import hashed_words
from seisflow.llm.rolling import Rolling
from seisflow.llm.tokens import grouped

#: A pair's number holds the first word's symbol above these bits and the second's in them.
WIDTH = 21
SYMBOLS = 1 << WIDTH
#: At most this many of the most frequent pairs are sent to all tasks.
COMMON = 1 << 21
#: The quantile of a language's trusted perplexities, and how far above it a text may lie.
QUANTILE, SLACK = 0.95, 1.25
PIECE = 1 << 20
SPREAD = 0x9E3779B1


@dataclass
class Model:
    """log2 probabilities in parts: a text's is the sum over its symbols and its known pairs."""
    symbols: np.ndarray
    common: np.ndarray
    gains: np.ndarray
    #: The other known pairs with their gains, and a bitmap that most unknown pairs fail.
    rare: DataFrame
    bits: np.ndarray


def pairs(texts: list[bytes], rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """The pair numbers of all texts, and where each text's begin; symbol 0 stands before and behind a text."""
    words, ends = hashed_words(texts, rolling)
    out = np.zeros(len(words) + len(texts) + 1, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    out[np.arange(len(words)) + text + 1] = words % np.uint64(SYMBOLS - 1) + np.uint64(1)
    return out[:-1] << WIDTH | out[1:], np.concatenate([[0], ends[:-1] + np.arange(1, len(texts))])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many there are of 1 to 4."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])


def _single(before: np.ndarray) -> np.ndarray:
    """Probability of each symbol by how many different ones precede it, interpolated with equal shares."""
    off = _discounts(*(int((before == k).sum()) for k in (1, 2, 3, 4)))
    taken = off[np.minimum(before, 3)]
    total = before.sum()
    return (before - taken + taken.sum() / SYMBOLS) / total if total else np.full(SYMBOLS, 1 / SYMBOLS)


def _count(trusted: DataFrame, text: str) -> DataFrame:
    def counted(batches):
        rolling, held, size = Rolling(room=2 * PIECE), [], 0

        def summed():
            numbers, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(n)], ["pair", "n"])

        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist() if t]
            for some in grouped(texts, list(map(len, texts)), PIECE):
                found = pairs(some, rolling)[0]
                held.append(found[found > 0])
                size += len(found)
                if size > 8 * PIECE:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return stored(trusted.select(named(text).alias("text")).mapInArrow(counted, "pair bigint, n bigint")
                  .groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs")


def _bit(pair):
    """A pair's place in the bitmap, for columns and arrays alike."""
    if isinstance(pair, Column):
        return (F.shiftright(pair, WIDTH) * SPREAD + pair).bitwiseAND(F.lit(FILTER_BITS - 1))
    return ((pair >> WIDTH) * SPREAD + pair) & (FILTER_BITS - 1)


def train(trusted: DataFrame, *, text: str = "text", common: int = COMMON) -> Model:
    """Fit the model on all of ``trusted``; null texts count as empty.

    A pair that trusted text holds only once is treated as unknown, and its share goes to
    unknown pairs: else every trusted text would vouch for itself.
    """
    counts = _count(trusted, text)
    sizes = dict(sorted(((r.n, r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True))
    off = _discounts(*(sizes.get(k, 0) for k in (1, 2, 3, 4)))
    off[1] = 1
    least, room = max(sizes, default=1) + 1, common
    for n, many in sizes.items():
        room -= many
        if n < 2 or room < 0:
            break
        least = n

    first, second = F.shiftright("pair", WIDTH).cast("int"), F.col("pair").bitwiseAND(F.lit(SYMBOLS - 1)).cast("int")
    none = F.lit(0).cast("bigint")
    sides = F.array(F.struct(first.alias("symbol"), F.col("n"), none.alias("before")),
                    F.struct(second.alias("symbol"), none.alias("n"), F.lit(1).cast("bigint").alias("before")))
    freed = sum((F.count_if(which) * float(off[k]) for k, which in
                 ((2, F.col("n") == 2), (3, F.col("n") > 2))), F.count_if(F.col("n") == 1))
    table = counts.select(F.inline(sides)).groupBy("symbol").agg(
        F.sum("n").cast("double").alias("n"), freed.cast("double").alias("freed"), F.sum("before").cast("int").alias("before")
    ).select("symbol", "before", F.col("freed").cast("float"), (F.col("freed") / F.nullif("n", F.lit(0.0))).cast("float").alias("open")).toArrow()
    at = table.column("symbol").to_numpy()
    before, freed, open_ = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.float32), np.ones(SYMBOLS, np.float32)
    before[at], freed[at] = table.column("before").to_numpy(), table.column("freed").to_numpy()
    open_[at] = table.column("open").fill_null(1.0).to_numpy()
    single = _single(before)
    shares = trusted.sparkSession.sparkContext.broadcast((freed, single.astype(np.float32)))

    def gained(batches):
        for batch in batches:
            pair, n = (batch.column(c).to_numpy() for c in ("pair", "n"))
            freed, single = shares.value
            gain = np.log2(1 + (n - off[np.minimum(n, 3)]) / (freed[pair >> WIDTH].astype(float) * single[pair & SYMBOLS - 1]))
            yield pa.RecordBatch.from_arrays([batch.column("pair"), pa.array(gain.astype(np.float32))], ["pair", "gain"])

    def gains(which):
        return counts.where(which).mapInArrow(gained, "pair bigint, gain float")

    often = gains(F.col("n") >= least).toArrow().sort_by("pair")
    rare = F.col("n").between(2, least - 1)
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    bit = _bit(F.col("pair")) + 1
    for r in counts.where(rare).groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        bits[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return Model((np.log2(open_) + np.log2(single)).astype(np.float32), often.column("pair").to_numpy(),
                 often.column("gain").to_numpy(), gains(rare), bits.ravel())


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang and perplexity of every row of ``docs``; texts without words have perplexity 1."""
    known = docs.sparkSession.sparkContext.broadcast((model.symbols, model.common, model.gains, model.bits))

    def scored(batches):
        symbols, common, gains, bits = known.value
        rolling, row = Rolling(room=2 * PIECE), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, begin = [(t or "").encode() for t in batch.column("text").to_pylist()], 0
            for some in grouped(texts, [len(t) + 1 for t in texts], PIECE):
                pair, begins = pairs(some, rolling)
                score, left = symbols[pair & SYMBOLS - 1].astype(float), np.ones(len(pair), bool)
                if len(common):
                    place = np.minimum(np.searchsorted(common, pair), len(common) - 1)
                    left = common[place] != pair
                    score += np.where(left, 0, gains[place])
                bit = _bit(pair)
                left &= bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                ends = np.cumsum(np.add.reduceat(left.astype(np.int32), begins))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(some))), *(batch.column(c).slice(begin, len(some)) for c in ("doc_id", "lang")),
                     pa.array(np.diff(begins, append=len(pair))), pa.array(np.add.reduceat(score, begins)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(pair[left]))],
                    ["row", "doc_id", "lang", "size", "score", "pairs"])
                begin += len(some)
                row += len(some)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(
        scored, f"row bigint, doc_id {kind}, lang string, size bigint, score double, pairs array<bigint>"), "text-scores")
    more = (rows.select("row", F.explode("pairs").alias("pair")).join(model.rare.hint("merge"), "pair")
            .groupBy("row").agg(F.sum("gain").alias("more")))
    score = F.col("score") + F.coalesce("more", F.lit(0.0))
    return rows.drop("pairs").join(more.hint("merge"), "row", "left").select(
        "doc_id", "lang", F.when(F.col("size") > 1, F.pow(F.lit(2.0), -score / F.col("size"))).otherwise(1.0).alias("perplexity"))


def judge(docs: DataFrame, trusted_ids: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", quantile: float = QUANTILE, slack: float = SLACK) -> DataFrame:
    """Perplexity of every document, and whether it is near its language's trusted text.

    ``trusted_ids`` has the ids of trusted documents as doc_id. Returns doc_id, lang,
    perplexity, threshold and keep. Texts without words, null included, have perplexity 1. A
    language without trusted documents, null included, has the threshold of all trusted text;
    without any trusted document everything is kept. Repeated rows are judged one by one.
    """
    docs = docs.select(named(doc_id).alias("doc_id"), named(lang).alias("lang"), named(text).alias("text"))
    trusted_ids = trusted_ids.select("doc_id").distinct()
    model = train(only(docs.select(F.col("doc_id").alias("id"), "text"), trusted_ids.select(F.col("doc_id").alias("id"))))
    scores = stored(perplexities(docs, model), "perplexity")
    trusted = scores.join(trusted_ids, "doc_id", "left_semi")
    high = F.percentile_approx("perplexity", quantile, 10_000)
    by_lang = trusted.groupBy(F.col("lang").alias("of")).agg(high.alias("own"))
    return (scores.join(F.broadcast(by_lang), F.col("of").eqNullSafe(F.col("lang")), "left")
            .crossJoin(F.broadcast(trusted.agg(high.alias("all"))))
            .withColumn("threshold", F.coalesce("own", "all") * slack)
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("keep")))
