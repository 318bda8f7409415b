"""Mix sources to target weights with nested hash thresholds.

Word counts are summed by source and hash bucket. The buckets below a source's budget
are taken whole; only the bucket on the boundary is split again by further hash bits.
Membership is then a comparison of a document's hash with its source's threshold: no
sort, no shuffle of documents, and the same choice on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import named, stored, whole_row

#: A run of characters other than space, tab and the line breaks U+000A to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, most: float) -> DataFrame:
    """Each source's target: (source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share the sum of
    all sizes. A target stops at ``most`` times its source; the excess goes to the others by
    weight. The windows hold one row per source, not per document.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("weight"), F.col("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.col("all") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes
            .withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))
            .withColumn("cap", F.col("source_size") * float(most))
            .withColumn("all", F.sum("source_size").over(everyone).cast("double"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(
                F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everyone))
            .select("source", "source_size", F.least(
                F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))
            ).alias("target")))


def _bits(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * level)


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the hash prefix up to which one more copy is taken."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    state = targets.withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int")).withColumn(
        "left", F.col("target") - F.col("passes") * F.col("source_size")).withColumn(
        "edge", F.lit(0).cast("long"))
    keep = ["source", "source_size", "target", "passes"]
    for level in range(1, LEVELS + 1):
        own = state.select(F.col("source").alias("of"), *keep[1:], "left", "edge")
        inside = sized.join(F.broadcast(own), F.col("of").eqNullSafe(F.col("source"))).where(
            F.shiftrightunsigned(_bits(level), BITS) == F.col("edge"))
        sums = inside.groupBy(*keep, "left", _bits(level).alias("bucket")).agg(
            F.sum("size").alias("words"))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        state = (sums.withColumn("up_to", up_to)
                 .groupBy(*keep, "left")
                 .agg(F.min(F.when(F.col("up_to") > F.col("left"), F.struct(
                     "bucket", "words", (F.col("up_to") - F.col("words")).alias("below")))
                 ).alias("at"))
                 .select(*keep, (F.col("left") - F.coalesce("at.below", F.lit(0))).alias("left"),
                         F.coalesce("at.bucket", F.lit(0)).alias("edge"),
                         F.coalesce("at.words", F.lit(0)).alias("words")))
    # Whole passes may meet the target; then blank documents get no further copy either.
    found = state.select(F.col("source").alias("of"), "passes", F.when(
        F.col("target") > F.col("passes") * F.col("source_size"),
        F.col("edge") + (F.col("left") * 2 > F.col("words")).cast("int")).otherwise(0).alias("edge"))
    # A source without words has no bucket on the boundary; none of its documents is taken.
    return targets.join(F.broadcast(found), F.col("of").eqNullSafe(F.col("source")), "left").select(
        *keep[:3], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("passes", "edge")])


def _mix(docs: DataFrame, doc_id: str, text: str, source: str, most: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source (under ``of``) what the mix takes of it."""
    sized = stored(docs.select(
        named(doc_id).alias("doc_id"), named(source).alias("source"),
        F.coalesce(F.regexp_count(named(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _hash(named(doc_id)).alias("hash")), "mix-sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), most), "mix-targets")
    return sized, stored(_thresholds(sized, targets).withColumnRenamed("source", "of"), "mix-thresholds")


def _hash(doc_id: Column) -> Column:
    return F.xxhash64(F.lit("mix"), doc_id)


def _copies() -> Column:
    return F.col("passes") + (_bits(LEVELS) < F.col("edge")).cast("int")


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", most: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs``: doc_id, size (its words), source_size, target (its
    source's) and copies, 0 to ``most``. A source taken k times and a fraction takes every
    document k times and those below its hash threshold once more, so the words taken miss
    the target by half a document at most. Rows that repeat an id share its fate. A null or
    blank text has size 0; a null source is a source of its own, last in order; a null id
    hashes like any other value. An empty table gives an empty result.
    """
    sized, chosen = _mix(docs, doc_id, text, source, most)
    return sized.join(F.broadcast(chosen), F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", most: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each repeated as often as it has copies."""
    _, chosen = _mix(docs, doc_id, text, source, most)
    rows = docs.select(whole_row(docs).alias("document"), named(source).alias("source"),
                       _hash(named(doc_id)).alias("hash"))
    return (rows.join(F.broadcast(chosen), F.col("of").eqNullSafe(F.col("source")))
            .withColumn("copies", _copies()).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))
