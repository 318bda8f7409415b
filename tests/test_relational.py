from pyspark.sql import functions as F

from seisflow.operators import relational as R


def test_extreme_rows_ties_and_nulls(spark):
    rows = [("a", 5.0, "x2", "p"), ("a", 5.0, "x1", None), ("a", 5.0, "x1", "q"),
            ("a", 1.0, "x0", "r"), ("b", None, "y1", "s"), ("b", None, "y0", "t"),
            (None, 3.0, "z", "u")]
    df = spark.createDataFrame(rows, "g string, v double, id string, plate string")
    found = R.extreme_rows(df.withColumn("less", -F.col("v")), "g", ["v", "less"],
                           [F.col("id"), F.col("plate").isNull(), F.col("plate")], ["id", "plate"]).collect()
    got = {r["g"]: tuple(r["v"]) for r in found}
    assert {r["g"]: tuple(r["less"]) for r in found} == {
        "a": (-1.0, "x0", "r"), "b": (None, "y0", "t"), None: (-3.0, "z", "u")}
    # Largest value, then smallest id, then smallest plate with NULL last.
    assert got["a"] == (5.0, "x1", "q")
    # All values NULL: the tie-break runs over every row of the group.
    assert got["b"] == (None, "y0", "t")
    # A NULL key is a group of its own.
    assert got[None] == (3.0, "z", "u")


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert R.spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert R.spread(wide, 4).rdd.getNumPartitions() == 6
    assert sorted(r[0] for r in R.spread(narrow, 4).collect()) == list(range(100))


def test_band_counts_and_min_support(spark):
    df = spark.createDataFrame([(v,) for v in [4.9, 5.0, 5.5, 6.0, 9.5, None]], "m double")
    row = df.agg(*R.band_counts(F.col("m"), [5, 6, 9], ["a", "b", "c"])).first()
    assert (row["a"], row["b"], row["c"]) == (2, 1, 1)
    groups = spark.createDataFrame([("x", 199), ("x", 200), ("y", 1)], "lab string, n long")
    kept = groups.filter(R.min_support(F.col("n"), F.col("lab"), ["x", "y"], [200, 1]))
    assert sorted((r["lab"], r["n"]) for r in kept.collect()) == [("x", 200), ("y", 1)]
