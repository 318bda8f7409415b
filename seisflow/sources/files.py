"""File and database sources and sinks.

Paths, URLs and credentials always come from the caller; nothing here names a
location of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Comma-separated text with a header, every column as nullable text; an
    empty cell is NULL.

    ``multiline`` allows quoted values spanning lines (free-text comments);
    it makes each file one split, so keep it off for large single-line files.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multiline).option("escape", '"').csv(path))


def write_csv_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV file set with a header; NULL is written as an empty cell and
    text is kept exactly (no trimming of leading or trailing blanks)."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Replace (by default) a Parquet dataset, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Replace a database table with a result."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table."""
    return spark.read.jdbc(url, table, properties=properties or {})
