"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A linear model over the words a text holds, trained with the non-negative risk estimator
for positive and unlabelled data: the unlabelled text's risk as negatives, less the share that
the class prior says is toxic, never counts below zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import named

WORDS = re.compile(r"\w+")
#: Documents the model is fitted on at most: confirmed toxic ones, and unlabelled ones.
MOST_TOXIC, MOST_UNLABELLED = 6_000, 18_000
#: A word counts if it is in so many fitted documents at least, and in more toxic ones than its
#: frequency explains by so many standard deviations.
LEAST_DOCUMENTS, LEAST_EXCESS = 8, 4.0
STEPS, PACE, DECAY = 250, 0.05, 5e-4


@dataclass
class ToxicityModel:
    """A weight for each known word, and what a text without any of them scores."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = map(self.weights.get, set(WORDS.findall((text or "").lower())))
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(filter(None, found)), -30, 30))))


def fit(rows: np.ndarray, words: np.ndarray, n_words: int, toxic: np.ndarray,
        prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias for documents given as (row, word) pairs; ``toxic`` marks positives."""
    n = len(toxic)
    share = np.where(toxic, prior / max(1, toxic.sum()), 0)
    rest = np.where(toxic, 0, 1 / max(1, (~toxic).sum()))
    weights, mean, var = np.zeros(n_words + 1), np.zeros(n_words + 1), np.zeros(n_words + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        z = np.clip(weights[-1] + np.bincount(rows, weights[words], n), -30, 30)
        p = 1 / (1 + np.exp(-z))
        negative = (rest - share) @ np.logaddexp(0, z)
        slope = (rest - share) * p
        pull = slope - share * (1 - p) if negative >= 0 else -slope
        grad = np.append(np.bincount(words, pull[rows], n_words), pull.sum())
        grad[:-1] += DECAY * weights[:-1]
        mean, var = 0.9 * mean + 0.1 * grad, 0.99 * var + 0.01 * grad * grad
        weights -= PACE * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.99**step)) + 1e-7)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
          toxic: str = "toxic") -> ToxicityModel:
    """Fit the model on a bounded sample of ``docs``.

    The sample holds up to ``MOST_TOXIC`` documents labelled 1 and ``MOST_UNLABELLED`` of all
    documents, chosen by a hash of the id. The share of 1 among all labels is the class prior.
    Without a toxic label every text scores the same low value.
    """
    labels = labels.select(named(doc_id).alias("id"), named(toxic).alias("toxic")).where("toxic is not null")
    docs = docs.select(named(doc_id).alias("id"), named(text).alias("text")).where("id is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return ToxicityModel({}, -5.0 if prior == 0 else 5.0)
    order = F.xxhash64(F.lit("toxicity"), "id")
    chosen = (labels.where("toxic = 1").select("id").orderBy(order, "id").limit(MOST_TOXIC)
              .withColumn("positive", F.lit(True))
              .unionByName(docs.select("id").orderBy(order, "id").limit(MOST_UNLABELLED)
                           .withColumn("positive", F.lit(False))))

    def bags(batches):
        for batch in batches:
            found = [sorted(set(WORDS.findall((t or "").lower()))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").cast(pa.string()), "positive": batch.column("positive"),
                "words": pa.array(found, pa.list_(pa.string()))})

    sample = docs.join(F.broadcast(chosen), "id").select("id", "positive", "text").mapInArrow(
        bags, "id string, positive boolean, words array<string>").persist()
    share = sample.agg(F.avg(F.col("positive").cast("int"))).first()[0] or 0.0
    usual = F.col("n") * F.lit(share)
    known = [r[0] for r in sample.select("positive", F.explode("words").alias("word"))
             .groupBy("word").agg(F.count("*").alias("n"), F.count_if("positive").alias("toxic"))
             .where((F.col("n") >= LEAST_DOCUMENTS)
                    & (F.col("toxic") - usual >= LEAST_EXCESS * F.sqrt(usual + 1)))
             .select("word").orderBy("word").collect()]
    place = sample.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(known)})

    def numbered(batches):
        for batch in batches:
            found = [[place.value[w] for w in own if w in place.value] for own in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "positive": batch.column("positive"),
                "words": pa.array(found, pa.list_(pa.int32()))})

    rows = sample.mapInArrow(numbered, "id string, positive boolean, words array<int>").toArrow()
    sample.unpersist()
    rows = rows.sort_by([("id", "ascending"), ("positive", "ascending")])
    bags_found = rows.column("words").combine_chunks()
    lengths = np.diff(bags_found.offsets.to_numpy())
    weights, bias = fit(np.repeat(np.arange(len(lengths)), lengths), bags_found.flatten().to_numpy(),
                        len(known), rows.column("positive").to_numpy().astype(bool), prior)
    return ToxicityModel(dict(zip(known, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text",
                   into: str = "score") -> DataFrame:
    """Add each whole text's score, 0 to 1, as column ``into``; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(ToxicityModel(*shared.value).score).astype(float)

    return docs.withColumn(into, score(F.coalesce(named(text), F.lit(""))))
