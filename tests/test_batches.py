"""Live reports don't depend on how a topic is cut into batches; made-up tsunami messages."""

import random

import pytest
from pyspark.sql import functions as F
from test_stream_rules import topic_of

from seisflow.streaming import batches, monitor
from seisflow.streaming import reports as RP
from seisflow.streaming import stored as ST
from seisflow.streaming.parse import parse_messages

ORDER = ("_file", "_pos")


@pytest.fixture(scope="module")
def topic(spark):
    """Mostly rising times with late records, one of them far ahead, and repeated ids."""
    draw, now, records = random.Random(8), 0.0, []
    for i in range(400):
        now += draw.random() * 5
        back = draw.choice([0] * 12 + [30, 70, 200, 800])
        records.append((now - back + (3000 if i == 350 else 0), draw.choice([None, *"abcdefgh", str(i), str(i)])))
    return topic_of(spark, records).cache()


@pytest.mark.parametrize("n", [1, 4, 23])
def test_any_cut_gives_the_same_windows(spark, topic, tmp_path, n):
    emitted = []
    step = batches.windows_by_batch(RP.minute_counts, lambda f, i: emitted.extend((i, *r) for r in f.collect()),
                                    str(tmp_path / "state"), order=ORDER, heartbeat="_hb")
    rows = topic.select("timestamp", *ORDER, F.lit(False).alias("_hb"))
    cuts = sorted(random.Random(n).sample(range(1, 400), n - 1))
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 400])):
        step(rows.where(F.col("_pos").between(a, b - 1)), i)
    last = (rows.where("_pos = 399").withColumn("_hb", F.lit(True)).withColumn("_pos", F.lit(400).cast("long"))
            .withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 5 HOURS")))
    step(last, n)
    want = sorted(map(tuple, ST.minute_counts(topic).collect()))
    assert sorted(r[1:] for r in emitted) == want
    sent = [r for r in emitted if r[0] == n]
    emitted.clear()
    step(last, n)  # a batch that is tried again
    assert sorted(emitted) == sorted(sent) and sent


@pytest.mark.parametrize("in_order", [True, False])
def test_each_row_of_a_batch_is_computed_once(spark, topic, tmp_path, in_order):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = topic.select("timestamp", *ORDER)
    step = batches.windows_by_batch(RP.minute_counts, lambda f, i: f.collect(), str(tmp_path / "state"), order=ORDER,
                                    in_order=in_order)
    step(rows.mapInArrow(counted, rows.schema), 0)
    assert computed.value == rows.count()


def test_partitions_that_arrive_together(spark, tmp_path):
    """Without a common order only earlier batches make a row late, and each first row counts once."""
    records = [(0, "a"), (200, "b"), (30, "c"), (20, "a"), (210, "d"), (900, "z")]
    rows = topic_of(spark, records).select("timestamp", (F.col("_pos") % 2).cast("int").alias("partition"), "offset")
    emitted = []
    step = batches.windows_by_batch(RP.minute_counts, lambda f, i: emitted.extend(map(tuple, f.collect())),
                                    str(tmp_path / "state"), order=("partition", "offset"), in_order=False, new_only=True)
    step(rows.where("offset < 3"), 0)
    step(rows, 1)  # the rows of the first batch come again
    assert [(r[0].minute, r[2]) for r in sorted(emitted)] == [(0, 2), (3, 2)]


def test_first_messages_in_any_order_and_after_a_restart(spark, topic, tmp_path):
    files = [topic.where(F.col("_pos") % 5 == i) for i in (3, 0, 4, 1, 2)]
    stream = (spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/*"))
    for some in (files[:2], files[2:]):
        for f in some:
            f.coalesce(1).write.parquet(f"{tmp_path}/topic/{len(list(tmp_path.glob('topic/*')))}")
        query = monitor.start_first_messages(stream, f"{tmp_path}/checkpoint", f"{tmp_path}/first")
        query.processAllAvailable()
        query.stop()
    assert sorted(monitor.first_messages(spark, f"{tmp_path}/first").collect(), key=str) == \
        sorted(ST.dedup_first(topic).select("id", "partition", "offset", "timestamp").collect(), key=str)


def test_live_leaderboard_is_that_of_all_rows_so_far(spark, topic, tmp_path):
    boards = []
    stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/*")
    tie = ["country", "cause"]
    query = None
    for i, end in enumerate((60, 61, 250, 400)):
        begin = (0, 60, 61, 250)[i]
        topic.where(F.col("_pos").between(begin, end - 1)).coalesce(1).write.parquet(f"{tmp_path}/topic/{i}")
        query = query or monitor.start_leaderboard(
            RP.country_causes(parse_messages(stream)), "source_count", tie, f"{tmp_path}/checkpoint",
            lambda f, i: boards.append(f.collect()))
        query.processAllAvailable()
        so_far = ST.country_causes(topic.where(F.col("_pos") < end), keep_late=True)
        assert boards[-1] == ST.top_groups(so_far, "source_count", tie).collect()
    query.stop()
    assert len(boards) == 4


def test_recomputed_windows_replace_stored_ones(spark, topic, tmp_path):
    folder, live = str(tmp_path / "report"), ST.country_causes(topic)
    ST.store_windows(live, folder, 0)
    assert sorted(ST.stored_windows(spark, folder).collect()) == sorted(live.collect())
    every = ST.country_causes(topic, keep_late=True)
    first = every.agg(F.min("window_start")).first()[0]
    for run in (1, 2):
        ST.store_windows(every.where(F.col("window_start") == first), folder, run)
        want = live.where(F.col("window_start") != first).union(every.where(F.col("window_start") == first))
        assert sorted(ST.stored_windows(spark, folder).collect()) == sorted(want.collect())
