"""Removal of earlier passages against a plain loop over all windows, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from seisflow.llm import passages

SPACES = " \t\n\x0b\f\r"


def plain(rows, length):
    """{row: (kept words, number of words)} by a dictionary of all windows."""
    order = sorted({(i is None, i or 0, t or "") for i, t in rows})
    seen, out = set(), {}
    for null, i, text in order:
        words = text.translate(str.maketrans(SPACES, " " * len(SPACES))).split(" ")
        words = [w for w in words if w]
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                gone[at:at + length] = [True] * length
            seen.add(window)
        out[(None if null else i, text)] = [w for w, g in zip(words, gone) if not g], len(words)
    return out


def made_up(seed, vocabulary):
    """Copies, near copies, passages within others, periodic and odd texts."""
    draw = random.Random(seed)
    names = ["".join(draw.choices("abcdeé中\xa0", k=draw.randint(1, 8))) for _ in range(vocabulary)]

    def text(n):
        return "".join(draw.choice(names) + draw.choice([" ", " ", " ", "  ", "\n", "\t", "\x0b"]) for _ in range(n))

    passage, long = text(60), text(200)
    near = long.replace(" ", " changed ", 60).replace(" changed ", " ", 59)
    texts = [None, "", " \n ", "x", long, long, near, passage, text(30) + passage + text(20), passage + passage,
             "ha " * 80, "ha ha ho " * 40, text(900), text(25), long[40:] + passage, "y" * 300 + " " + long,
             "y" * 301 + " " + long]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,vocabulary", [(1, 300), (2, 4), (3, 2), (4, 40)])
def test_earlier_passages_go(spark, seed, vocabulary):
    rows = made_up(seed, vocabulary)
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("body", F.lit("clash")).repartition(5)
    want = plain(rows, 20)
    for r in passages.drop_repeated_passages(docs).collect():
        kept, n = want[(r.doc_id, dict(rows)[r.doc_id] or "")]
        assert (r.kept, r.n_words, r.n_removed) == (" ".join(kept), n, n - len(kept))
        assert sum(s.end - s.begin for s in r.spans) == r.n_removed


def test_repeated_and_missing_ids(spark):
    # Made up: a text under a null id, twice under one id, and under a later one.
    text = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([("a", text), ("a", text), ("b", text), (None, text), ("b", other), (None, other)],
                                 "name string, words string")
    found = passages.drop_repeated_passages(docs, doc_id="name", text="words").collect()
    assert sorted((r.doc_id or "", r.n_words, r.n_removed) for r in found) == [
        ("", 30, 30), ("", 40, 40), ("a", 40, 0), ("a", 40, 0), ("b", 30, 0), ("b", 40, 40)]
    assert passages.drop_repeated_passages(docs.limit(0), doc_id="name", text="words").count() == 0


def test_long_texts_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECE", 500)
    rows = made_up(7, 30) + [(90, "z" * 3000 + " tail " * 30), (91, "z" * 3000 + " tail " * 30)]
    words, bounds = passages.hashed_words([(t or "").encode() for _, t in rows], passages.Rolling())
    want = plain(rows, 20)
    ends = []
    for i, t in rows:
        ends.append((ends[-1] if ends else 0) + want[(i, t or "")][1])
    assert bounds.tolist() == ends and len(words) == ends[-1]
    assert (words[bounds[-3]:bounds[-2]] == words[bounds[-2]:]).all()
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((r.kept == " ".join(want[(r.doc_id, dict(rows)[r.doc_id] or "")][0])) for r in found)
