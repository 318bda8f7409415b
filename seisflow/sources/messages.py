"""Message topics: publishing rows as keyed JSON messages, and reading topics.

A topic is read either from a broker (``format="kafka"``) or from a stored
table of broker records with the same envelope (key, value, topic, partition,
offset, timestamp, timestampType). Stored topics carry their arrival order as
(``_file``, ``_pos``): the file and the row position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

TOPIC = "tsunamis"

ENVELOPE = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()),
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def to_messages(rows: DataFrame, key_col: str | None = None, leave_out: Sequence[str] = ()) -> DataFrame:
    """Each row as a message: the key is the first (or ``key_col``) column as
    UTF-8 bytes (empty bytes for NULL); the value is a JSON object of every
    column as text under its own name, NULL written as "". Columns to ``leave_out`` of
    the object stay beside it."""
    key_col = key_col or rows.columns[0]
    payload = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in rows.columns if c not in leave_out])
    return rows.select(
        F.coalesce(F.col(key_col).cast("string"), F.lit("")).cast("binary").alias("key"),
        F.to_json(payload).cast("binary").alias("value"), *leave_out)


def messages_from_download(spark: SparkSession, csv_path: str, key_col: str = "ID") -> DataFrame:
    """A CSV download (header, all text) as keyed JSON messages, with their ``place`` in the files."""
    from seisflow.sources.files import read_csv_text
    rows = read_csv_text(spark, csv_path, multiline=True)
    # Ids that increase within a file and from file to file.
    return to_messages(rows.withColumn("place", F.monotonically_increasing_id()), key_col, leave_out=["place"])


def publish(messages: DataFrame, *, fmt: str = "kafka", topic: str = TOPIC,
            path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Send messages to a broker topic (``fmt="kafka"``, servers in ``options``)
    or append them to a stored topic at ``path`` (any file format).

    Messages with a ``place`` are sent in that order: the tasks hold one stretch each.
    """
    if "place" in messages.columns:
        messages = messages.repartitionByRange("place").sortWithinPartitions("place")
    if fmt == "kafka":
        (messages.selectExpr("key", "value").write.format("kafka")
         .options(**(options or {})).option("topic", topic).save())
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(path)


def read_stored_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic table with its arrival order (``_file``, ``_pos``)."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"))


def read_topic_stream(spark: SparkSession, *, fmt: str = "kafka", topic: str = TOPIC,
                      path: str | None = None, starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream.

    With ``fmt="kafka"`` the broker options (``kafka.bootstrap.servers`` ...)
    come from ``options`` and ``starting_offsets`` chooses where a new query
    starts (a restarted query resumes from its checkpoint instead). Any other
    format reads record files with the broker envelope dropped into ``path``.
    """
    if fmt == "kafka":
        return (spark.readStream.format("kafka").options(**(options or {}))
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    reader = spark.readStream.format(fmt).schema(ENVELOPE).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
