"""Helpers the text operators share: stored intermediate tables and column access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.session import fresh_folder

#: The characters that separate words and are stripped from line ends.
SPACES = " \t\n\x0b\f\r"
#: Bits of the filter that spares most texts a shuffle: 16 MB, whatever the number of texts.
FILTER_BITS = 1 << 27


def named(column: str) -> Column:
    """A top-level column, whatever characters its name holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read finished files, so a lost executor costs a
    reread and not the work that led here.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, label)
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, safe from clashes with added columns."""
    return F.struct(*[named(c).alias(c) for c in docs.columns])


def only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, which must be distinct.

    A bitmap of hashed ids, of bounded size, goes to all tasks and drops most other rows
    where they are read; the join settles the rest. It is an inner join, because the
    optimizer moves a semi join below the bitmap, and then all texts are shuffled. It never
    broadcasts the ids, so that it behaves alike at every size.
    """
    def bit(name):
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))

    bits = ids.select(bit("id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    at = F.bitmap_bit_position(bit("id"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = texts.join(F.broadcast(bits), F.bitmap_bucket_number(bit("id")) == F.col("part")).where(
        F.getbit(byte, (at % 8).cast("int")) == 1)
    return near.select(texts.columns).join(ids.hint("merge"), "id")
