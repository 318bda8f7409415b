"""A topic stored in archive and quarantine over several runs; made-up and broken messages."""

import datetime as dt

import pytest

from seisflow.sources.messages import ENVELOPE, read_topic_stream
from seisflow.streaming import archive

# Offset 3 of partition 0 is missing, as are 2 and 3 of partition 1.
VALUES = {(0, 0): b'{"ID": "1"}', (0, 1): b'{"ID": ', (0, 2): b" {} \n", (0, 4): b'{"ID": "1"} {"ID": "2"}',
          (1, 1): b'{"a": "\xff"}', (1, 4): b"[]", (1, 5): None, (1, 6): b'{"ID": "1"}'}


@pytest.mark.parametrize("stops", [[], [1], [3, 4], [8]])
def test_each_record_is_stored_once(spark, tmp_path, stops):
    rows = [(b"k", v, "tsunamis", p, o, dt.datetime(2026, 1, 1), 0) for (p, o), v in VALUES.items()]
    for i, (a, b) in enumerate(zip([0, *stops], [*stops, len(rows)])):
        spark.createDataFrame(rows[a:b], ENVELOPE).write.parquet(f"{tmp_path}/topic/{i}")
        stream = read_topic_stream(spark, fmt="parquet", path=f"{tmp_path}/topic/*")
        archive.start_archive(stream, f"{tmp_path}/kept", f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(map(tuple, archive.offset_report(spark, f"{tmp_path}/kept").collect())) == [
        (0, 0, 4, 2, 2, 1), (1, 1, 6, 1, 3, 2)]
    kept = archive.stored_records(spark, f"{tmp_path}/kept", archive.ARCHIVE)
    assert kept.columns == [f.name for f in ENVELOPE] and {(r.partition, r.offset) for r in kept.collect()} == {
        (0, 0), (0, 2), (1, 6)}
