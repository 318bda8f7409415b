"""From raw documents to packed training sequences, in stages written one after another.

``run`` removes toxic documents, lines that documents share and near copies, mixes the
sources to their target weights and packs what is left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm import lines, mixing, neardup, packing, toxicity
from seisflow.llm.common import only, stored, whole_row
from seisflow.llm.queries import TOXIC_FROM


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null texts count as empty."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.select(whole_row(docs).alias("document"), "text")
    return toxicity.score_toxicity(rows, model).where(F.col("score") < TOXIC_FROM).select("document.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds too."""
    found = lines.drop_shared_lines(docs)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(
                   F.col("document.n_chars"))}
    return found.select([changed.get(f.name, F.col(f"document.{f.name}")).cast(f.dataType).alias(f.name)
                         for f in docs.schema.fields])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Rows that repeat an id are one document, and so are rows without an id that have equal texts.
    """
    copies = neardup.near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.where("doc_id is not null").join(copies.union(repeated).distinct(), "doc_id", "left_anti")
    # Few or no rows repeat an id, so only those are put together.
    rows = docs.select(F.col("doc_id").alias("id"), whole_row(docs).alias("document"))
    first = only(rows, repeated.join(copies, "doc_id", "left_anti").withColumnRenamed("doc_id", "id")).dropDuplicates(["id"])
    nameless = docs.where("doc_id is null").dropDuplicates(["text"])
    return single.select(docs.columns).union(first.select("document.*")).union(nameless)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Workers still hold memory of the stages before, so they remember fewer pieces of text.
    """
    return packing.pack_documents(docs, remembered=250_000)


STAGES = [("toxicity", without_toxic), ("shared lines", without_shared_lines),
          ("near copies", without_near_copies), ("source mix", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and reread."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
