"""Drop lines that several documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import SPACES, named, stored, whole_row

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                      min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Keep a shared line only in the first document that holds it.

    Lines are compared by ``line_key``. A key of at least ``min_chars`` characters found in
    ``min_documents`` documents or more loses all its lines except those of the document with
    the smallest id. Returns per row of ``docs``: document (the row), kept_text, n_lines
    and n_dropped.

    A null or empty text is one empty line. Rows that share the smallest id all keep their
    lines; a null id comes after all others. Keys meet as two 64-bit hashes: one row per
    distinct key and document is counted, combined before the shuffle, and only keys over
    the threshold are joined back to line positions.
    """
    rows = docs.select(named(doc_id).alias("id"), F.coalesce(named(text), F.lit("")).alias("text"))
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")]
    long_keys = F.filter(F.transform(F.split("text", "\n", -1), line_key),
                         lambda k: F.char_length(k) >= min_chars)
    shared = stored(
        rows.select("id", F.explode(F.array_distinct(long_keys)).alias("key"))
        .select("id", *hashes).groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.min("id").alias("keeper"))
        .where(F.col("documents") >= min_documents).drop("documents"), "shared-lines")
    dropped = (
        rows.select("id", F.xxhash64("text").alias("body"),
                    F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .select("id", "body", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars).select("id", "body", "position", *hashes)
        .join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "body").agg(F.collect_set("position").alias("gone")))
    whole = docs.select(whole_row(docs).alias("document"), named(doc_id).alias("own_id"),
                        F.coalesce(named(text), F.lit("")).alias("text"))
    joined = whole.join(dropped, F.col("own_id").eqNullSafe(F.col("id"))
                        & (F.xxhash64("text") == F.col("body")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")),
                       lambda i: F.get(F.col("lines"), i))
    return (joined.withColumn("lines", lines)
            .select("document",
                    F.when(F.col("gone").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))
