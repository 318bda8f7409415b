"""Event-time rules: the stored-topic forms against hand-worked micro-batch cases."""

import datetime as dt
import json


from seisflow.operators import eventtime as ET
from seisflow.streaming import stored as ST

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def topic_of(spark, records):
    """records: (seconds after T0, id) in arrival order; made-up tsunami payloads."""
    rows = []
    for pos, (sec, ident) in enumerate(records):
        payload = {"ID": ident, "COUNTRY": "X", "CAUSE": "Earthquake", "REGION": "R"}
        rows.append((ident.encode() if ident else b"", json.dumps(payload).encode(), "tsunamis",
                     0, pos, T0 + dt.timedelta(seconds=sec), 0, "f", pos))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int, "
                                       "_file string, _pos bigint")


def minute_counts(df):
    return {r["window_start"].minute: r["message_count"] for r in ST.minute_counts(df).collect()}


def test_late_rows_are_dropped_per_record(spark):
    # Arrivals (mm:ss): 00:05, 00:59, 01:00, 01:30, 01:31, 02:20, 00:10, 02:01, 03:15.
    secs = [5, 59, 60, 90, 91, 140, 10, 121, 195]
    df = topic_of(spark, [(s, f"id{i}") for i, s in enumerate(secs)])
    # 00:10 arrives after 02:20 (watermark 02:10 >= window end 01:00): late.
    # Per record, 01:00 is counted in minute 1 and 02:01 in minute 2.
    assert minute_counts(df) == {0: 2, 1: 3, 2: 2, 3: 1}
    late = ST.late_messages(df).collect()
    assert [(r["offset"], r["window_start"].minute) for r in late] == [(6, 0)]
    assert late[0]["watermark"] == T0 + dt.timedelta(seconds=130)


def test_window_closing_exactly_at_watermark_is_late(spark):
    # The second record moves the watermark to 01:00 exactly; a 00:30 record then is late.
    df = topic_of(spark, [(0, "a"), (70, "b"), (30, "c")])
    assert minute_counts(df) == {0: 1, 1: 1}


def test_first_per_id_keeps_arrival_order_and_null_ids(spark):
    df = topic_of(spark, [(5, "a"), (6, "b"), (7, "a"), (8, None), (9, None)])
    got = {r["id"]: r["offset"] for r in ST.dedup_first(df).collect()}
    assert got == {"a": 0, "b": 1, None: 3}


def test_running_max_matches_python_across_chunks(spark):
    import random
    rnd = random.Random(5)
    vals = [rnd.randint(0, 1000) for _ in range(300)]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(vals)], "_file string, _pos long, v long")
    got = {r["_pos"]: r["m"] for r in
           ET.running_max_before(df, "v", "_file", "_pos", "m", chunk_rows=16).collect()}
    best, expect = None, {}
    for i, v in enumerate(vals):
        expect[i] = best
        best = v if best is None else max(best, v)
    assert got == expect


def test_windows_are_emitted_by_the_first_row_past_their_end(spark):
    # Windows end at 01:00, 02:00 and 06:00; 05:40 passes two of them by ten seconds, 01:30 comes late.
    df = topic_of(spark, [(5, "a"), (65, "b"), (340, "c"), (90, "d"), (100, "e")])
    got = [(r.window_end.minute, r.emitted_at, r.delay_seconds) for r in ST.emission_lag(df).orderBy("window_end").collect()]
    at = T0 + dt.timedelta(seconds=340)
    assert got == [(1, at, 280.0), (2, at, 220.0), (6, None, None)]


def test_windows_search_rows_that_rise_in_time(spark):
    import random
    draw, now, secs = random.Random(3), 0.0, []
    for _ in range(500):
        now += draw.random() * 20
        secs.append(now - draw.choice([0, 0, 0, 15, 90, 400]))
    rows = [T0 + dt.timedelta(seconds=s) for s in secs]
    want, latest = {}, None
    for t in rows:
        end = t.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        if latest is None or end > latest - dt.timedelta(seconds=10):
            want[end] = next((r for r in rows if r >= end + dt.timedelta(seconds=10)), None)
        latest = max(t, latest or t)
    got = ST.emission_lag(topic_of(spark, [(s, "x") for s in secs])).collect()
    assert {r.window_end: r.emitted_at for r in got} == want and len(got) == len(want)
