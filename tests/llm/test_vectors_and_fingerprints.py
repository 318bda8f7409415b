"""Nearest vectors against all inner products, and fingerprints of edited texts."""

import numpy as np
from pyspark.sql import functions as F

from seisflow.llm import neighbours
from seisflow.llm.fingerprints import differing, fingerprint, fingerprint_texts, likeness
from seisflow.llm.rolling import Rolling


def test_nearest_vectors(spark):
    points = np.random.default_rng(2).normal(size=(600, 16))
    points[5] = points[6] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]),
           (920, [1.0] * 17)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & set(own.vec_id))
        assert len(own) == 20 and np.allclose(own.score, scores[own.vec_id]) and own.score.is_monotonic_decreasing
    assert hits >= 0.9 * 20 * 30


def test_fewer_vectors_than_asked_for(spark):
    few = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [3, 2, 1]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0


def test_fingerprints_locate_edits(spark):
    draw = np.random.default_rng(3)
    lines = [" ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(25)) for _ in range(40)]
    text, rolling = "\n".join(lines), Rolling()
    edited = "\n".join([*lines[:30], "another line", *lines[31:]])
    one, other = fingerprint(text, rolling), fingerprint(edited, rolling)
    assert one == fingerprint(text, Rolling()) != other and likeness(one, one) == 1
    assert 0.9 < likeness(one, other) < 1 and len(differing(one, other)) == 1 and not differing(one, one)
    frame = spark.createDataFrame([(1, text, edited), (2, None, "")], "id long, a string, b string")
    out = fingerprint_texts(frame, "a", ("b",)).orderBy("id").collect()
    assert out[0].a_fingerprint == one and out[1].b_likeness == 1.0


def test_ties_go_to_the_smaller_id(spark):
    points = np.random.default_rng(5).integers(-2, 3, size=(900, 5))
    points[:, 0] = 1
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points.astype(float))]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest(docs, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    same = 0
    for query, own in found.groupby("query_id"):
        scores = (points @ points[query]).astype(float)
        assert np.array_equal(own.score, scores[own.vec_id])
        scores[query] = -np.inf
        want = np.lexsort((np.arange(900), -scores))[:20]
        same += np.array_equal(own.vec_id, want)
    assert same >= 0.9 * 45


def test_regular_texts_have_fingerprints_of_their_own():
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    assert fingerprint(one, Rolling()) != fingerprint(other, Rolling())
    assert fingerprint(one, Rolling())[:32] != fingerprint(other, Rolling())[:32]
