"""Named queries over a folder of tables (``documents.parquet``, ``embeddings.parquet``, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm import (archive, lines, mixing, neardup, neighbours, packing, passages, perplexity,
                          repeats, toxicity)
from seisflow.session import fresh_folder


#: Scores from here on mark a text as toxic.
TOXIC_FROM = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to coded files and report what reading them back gives."""
    files = fresh_folder(spark, "token-files")
    archive.write_token_files(_documents(spark, folder), files)
    return archive.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packing.pack_documents(_documents(spark, folder))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that other documents hold too, all but the first document's."""
    return lines.drop_shared_lines(_documents(spark, folder)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources to their target weights."""
    return mixing.mix_sources(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model that never sees a quarter of the labels."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs.where(~held_out),
                           spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class every document with its exact and near copies."""
    return neardup.near_duplicates(_documents(spark, folder))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 400 bytes or more that stand anywhere else in the documents."""
    return repeats.remove_repeats(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop passages of 20 words or more that an earlier place in the documents holds."""
    return passages.drop_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the text labelled as good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return perplexity.judge(_documents(spark, folder), trusted)
