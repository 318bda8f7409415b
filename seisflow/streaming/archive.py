"""Keep a topic for later backfills: readable messages in an archive, all others in quarantine.

Both are partitions of one table (``place``), written by Spark's file sink: its log of finished
batches and the stream's checkpoint together store each record once, restarts included. The
log is read with the table, so read the folder as a whole and filter by ``place``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seisflow.functions import columns as C

ARCHIVE, QUARANTINE = "archive", "quarantine"


def start_archive(records: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Store all records available now, unchanged, by whether their value is one JSON object."""
    return (records.withColumn("place", F.when(C.is_json_object("value"), ARCHIVE).otherwise(QUARANTINE))
            .writeStream.format("parquet").partitionBy("place").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(folder))


def stored_records(spark: SparkSession, folder: str, place: str) -> DataFrame:
    """The records in the archive or in quarantine, with the columns they came with."""
    return spark.read.parquet(folder).where(F.col("place") == place).drop("place")


def offset_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each topic partition: where its offsets begin and end, how many records lie in each
    place, and how many offsets between have no record."""
    kept = spark.read.parquet(folder)
    return kept.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(F.col("place") == ARCHIVE).alias("archived"),
        F.count_if(F.col("place") == QUARANTINE).alias("quarantined")).withColumn(
        "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("archived") - F.col("quarantined"))
