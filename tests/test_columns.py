import datetime as dt

from pyspark.sql import functions as F

from seisflow.functions import columns as C


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_lenient_int_takes_integer_part(spark):
    got = [r[0] for r in one_col(spark, ["12", "12.0", "12.7", "", "x", " 7 ", None])
           .select(C.lenient_int("v")).collect()]
    assert got == [12, 12, 12, None, None, 7, None]


def test_lenient_float_trims_and_nulls(spark):
    got = [r[0] for r in one_col(spark, [" 4.5 ", "abc", "", "-0.25"])
           .select(C.lenient_float("v")).collect()]
    assert got == [4.5, None, None, -0.25]


def test_parse_time_zone_and_junk(spark):
    got = [r[0] for r in one_col(spark, ["1970-01-01T00:15:37.400Z", "2001-02-03 04:05:06",
                                         "2001-02-03T04:05:06+02:00", "unknown"])
           .select(C.parse_time("v")).collect()]
    assert got[0] == dt.datetime(1970, 1, 1, 0, 15, 37, 400000)
    assert got[1] == dt.datetime(2001, 2, 3, 4, 5, 6)
    assert got[2] == dt.datetime(2001, 2, 3, 2, 5, 6)
    assert got[3] is None


def test_century_edges(spark):
    df = one_col(spark, ["1900-06-01", "1901-01-01", "2000-12-31", "2001-01-01", None])
    got = [r[0] for r in df.select(C.century_of(F.col("v").cast("timestamp"))).collect()]
    assert got == [None, "20th", "20th", "21st", None]


def test_season_boundaries(spark):
    days = ["2020-03-19", "2020-03-20", "2020-06-20", "2020-06-21", "2020-09-22",
            "2020-09-23", "2020-12-21", "2020-12-22", None]
    got = [r[0] for r in one_col(spark, days)
           .select(C.season_of(F.col("v").cast("timestamp"))).collect()]
    assert got == ["Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall",
                   "Winter", "Winter"]


def test_day_offset_is_calendar_days(spark):
    df = spark.createDataFrame([("2020-01-01 23:59:59", "2020-01-02 00:00:01")], "a string, b string")
    got = df.select(C.day_offset(F.col("b").cast("timestamp"),
                                 F.col("a").cast("timestamp"))).first()[0]
    assert got == 1


def test_band_labels(spark):
    df = one_col(spark, [4.9, 5.0, 6.99, 9.0, None], "double")
    got = [r[0] for r in df.select(C.band_label("v", C.MAGNITUDE_CATEGORY_EDGES,
                                                C.MAGNITUDE_CATEGORY_LABELS,
                                                below=C.MAGNITUDE_CATEGORY_BELOW)).collect()]
    assert got == ["5.0-", "5.0-5.9", "6.0-6.9", "9.0+", None]


def test_ordinal_round_trip_and_rounding(spark):
    labels = C.DAMAGE_LABELS
    rows = [("a", labels[1]), ("a", labels[2]), ("b", labels[0]), ("b", labels[0]),
            ("b", labels[1]), ("c", "limited (<$1 million)"), ("c", labels[0] + " ")]
    df = spark.createDataFrame(rows, "g string, v string")
    out = {r["g"]: (r["n"], r["lab"]) for r in df.groupBy("g").agg(
        F.count(C.ordinal_encode("v", labels)).alias("n"),
        C.ordinal_decode(C.rounded_mean_code(C.ordinal_encode("v", labels)), labels)
        .alias("lab")).collect()}
    assert out["a"] == (2, labels[2])       # mean 2.5 rounds half up to 3
    assert out["b"] == (3, labels[0])       # mean 1.33 rounds to 1
    assert out["c"] == (0, None)            # case and space variants are not labels


def test_decode_json_exact_keys(spark):
    # Made-up payloads: a lower-case key and a deliberately truncated object.
    rows = [(b'{"ID": "1", "YEAR": "2000", "URL": "x"}',), (b'{"id": "2"}',), (b'{"ID": "3"',)]
    df = spark.createDataFrame(rows, "value binary")
    got = [(r["s"]["ID"] if r["s"] else None) for r in
           df.select(C.decode_json("value", ["ID", "YEAR"]).alias("s")).collect()]
    assert got == ["1", None, None]
