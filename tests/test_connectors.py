"""Source and sink round trips: CSV text, Parquet, JDBC (in-memory embedded Derby,
visible only to this process), and broker-envelope files read as a stream."""

import uuid

from pyspark.sql import functions as F

from seisflow.plans import jobs
from seisflow.session import fresh_folder
from seisflow.sources import files, messages


def test_csv_text_round_trip_keeps_text_exactly(spark):
    # Made-up rows with quotes, a line break, padding and non-ASCII letters.
    rows = [("1", ' 12 km NNE of "Town", Área '), ("2", "line one\nline two"), ("3", None)]
    df = spark.createDataFrame(rows, "ID string, COMMENTS string")
    out = fresh_folder(spark, "csv-test")
    files.write_csv_text(df, out)
    back = files.read_csv_text(spark, out, multiline=True)
    assert back.columns == ["ID", "COMMENTS"]
    assert sorted(back.collect(), key=lambda r: r["ID"]) == sorted(df.collect(), key=lambda r: r["ID"])


def test_parquet_sink_replaces(spark):
    out = fresh_folder(spark, "parquet-test")
    files.write_parquet(spark.range(5), out)
    files.write_parquet(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3


def test_jdbc_sink_and_scan_round_trip(spark, small):
    url = f"jdbc:derby:memory:seisflow{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stats = spark.read.parquet(f"{small}/plate_shapes.parquet").select("plate_name")
    write = jobs.jdbc_writer(url, props)
    write(stats, "PLATES")
    write(stats.limit(3), "PLATES")
    back = files.read_jdbc(spark, url, "PLATES", props)
    assert back.count() == 3


def test_envelope_files_read_as_stream(spark, small):
    topic = spark.read.parquet(f"{small}/tsunami_messages.parquet")
    folder = fresh_folder(spark, "topic-test")
    files.write_parquet(topic.select([f.name for f in messages.ENVELOPE.fields]), f"{folder}/seg-0")
    stream = messages.read_topic_stream(spark, fmt="parquet", path=f"{folder}/*")
    q = (stream.writeStream.format("memory").queryName("topic_copy")
         .option("checkpointLocation", f"{folder}-checkpoint").start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.table("topic_copy").count() == topic.count()


def test_published_messages_decode_back(spark, small):
    cat = spark.read.parquet(f"{small}/tsunami_catalog.parquet")
    msgs = messages.to_messages(cat, "ID")
    parsed = msgs.select(F.col("key").cast("string").alias("k"),
                         F.from_json(F.col("value").cast("string"),
                                     "ID string, COMMENTS string").alias("v"))
    mism = parsed.filter((F.col("k") != F.col("v.ID")) & F.col("v.ID").isNotNull())
    assert mism.count() == 0 and parsed.count() == cat.count()


def test_messages_are_published_in_file_order(spark, tmp_path):
    rows = spark.range(500).selectExpr("cast(id * 7 % 500 as string) ID", "'made up' as `TEXT`")
    files.write_csv_text(rows.coalesce(3), f"{tmp_path}/download")
    messages.publish(messages.messages_from_download(spark, f"{tmp_path}/download"), fmt="parquet", path=f"{tmp_path}/topic")
    sent = spark.read.parquet(f"{tmp_path}/topic")
    order = [bytes(r.key).decode() for r in sent.orderBy(F.input_file_name(), F.monotonically_increasing_id()).collect()]
    assert order == [r.ID for r in files.read_csv_text(spark, f"{tmp_path}/download", multiline=True).collect()]
    assert set(sent.columns) == {"key", "value", "place"} and "place" not in bytes(sent.first().value).decode()
