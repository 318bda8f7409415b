"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every date part and text time is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Executors must be able to reach it, so there is no local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` below the checkpoint root and read it back.

    Cuts the lineage: later steps read finished files, so a lost executor costs a
    reread and not the work that led here.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, label)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
