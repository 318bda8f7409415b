"""The pipeline's stages one by one, on made-up documents with nulls, copies and clashing names."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "toxicity double, score double, document string, text_hash string, copies int")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    return [" ".join(draw.choices(words, k=60)) for _ in range(400)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.7, 0.9, "d", "h", 5) for i, t in rows], SCHEMA)


def test_toxic_documents_go(spark, texts, tmp_path):
    # The insult is made up.
    docs = table(spark, [(i, f"{t} zounderkite" if i % 8 == 0 else t) for i, t in enumerate(texts)] + [(900, None)])
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert {(r.toxicity, r.score) for r in rows} == {(0.7, 0.9)}
    assert abs(len(rows) - 351) < 8 and 900 in {r.doc_id for r in rows}


def test_shared_lines_go(spark):
    docs = table(spark, [(1, "a line for everybody\nmine"), (2, "A line for everybody \nyours"), (3, None)])
    kept = corpus_pipeline.without_shared_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [
        (1, "a line for everybody\nmine", 25), (2, "yours", 5), (3, None, 0)]


def test_one_of_each_group_of_copies_stays(spark, texts):
    near = texts[0] + " more"
    docs = table(spark, [(5, texts[0]), (7, texts[0]), (7, texts[0]), (8, near), (9, texts[1]), (9, texts[1]),
                         (None, texts[2]), (None, texts[2]), (None, texts[3])])
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(5, texts[0]), (9, texts[1]), (0, texts[2]), (0, texts[3])])
    assert corpus_pipeline.without_near_copies(spark, docs.limit(0), "").count() == 0
