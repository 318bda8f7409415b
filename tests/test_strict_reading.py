"""Text that only looks like a number, time or JSON object reads as NULL."""

from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.operators import polygons
from seisflow.sources.messages import ENVELOPE
from seisflow.streaming.parse import parse_messages


def test_only_decimal_numbers(spark):
    texts = ["NaN", "inf", "12d", "12f", "0x1p3", "", " 1.5 ", "-2", "3e1", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.lenient_float("t")).collect()] == [None] * 6 + [1.5, -2.0, 30.0, 0.5]
    assert [r[0] for r in df.select(C.lenient_int("t")).collect()] == [None] * 6 + [1, -2, 30, 0]


def test_time_needs_a_date(spark):
    df = spark.createDataFrame([("12:30",), ("unknown",), ("2009-09-09T01:15:55.250Z",)], "t string")
    assert [r[0] is None for r in df.select(C.parse_time("t")).collect()] == [True, True, False]


def test_payload_is_one_object(spark):
    # Made-up payloads, most of them broken on purpose.
    texts = ['{"ID": "1"}', ' {"ID": "1", "x": [{}]}\n', '{"ID": "1"} junk', '{"ID": "1"}, {"ID": "2"}', '{"ID": "1',
             "[]", "7", '{"ID": "1"}] junk', "{'ID': '1'}", '{"ID": NaN}', '[{"ID": "1"}]', "null", "",
             '{"ID": "1"}, {"payload end": "1"}], [']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.decode_json("t", ["ID"])["ID"]).collect()] == ["1"] * 2 + [None] * 12
    assert spark.sql("select X'7B224944223A22FF227D' t").select(C.decode_json("t", ["ID"])).first()[0] is None


def test_payloads_are_parsed_once(spark):
    raw = spark.createDataFrame([], ENVELOPE)
    assert parse_messages(raw)._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def test_times_without_seconds(spark):
    texts = ["2009-09-09T01:15Z", "2009-09-09T01:15+02:00", "2009-09-09 01:15", "2009-09-09T01:15:30Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.parse_time("t").cast("string")).collect()] == [
        "2009-09-09 01:15:00", "2009-09-08 23:15:00", "2009-09-09 01:15:00", "2009-09-09 01:15:30"]


def test_outline_text_may_start_with_any_white_space(spark):
    df = spark.createDataFrame([("\t\nPOLYGON ((0 0, 1 0, 1 1, 0 0))",)], "t string")
    assert df.select(polygons._normalise(F.col("t"))).first()[0].startswith("POLYGON((0 0,1 0")
