"""Tsunami broker records to typed events.

The payload is one tsunami event as a JSON object of text fields named as in
the download (upper case). Fields are taken by exact name, numbers are read
leniently, and the envelope's timestamp is the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions import columns as C
from seisflow.functions import geo
from seisflow.operators.relational import with_computed

# Payload fields read from each message, in output order.
PAYLOAD_FIELDS = [
    "ID", "YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "LATITUDE", "LONGITUDE",
    "LOCATION_NAME", "COUNTRY", "REGION", "CAUSE", "EVENT_VALIDITY",
    "EQ_MAGNITUDE", "EQ_DEPTH", "TS_INTENSITY",
    "DAMAGE_TOTAL_DESCRIPTION", "HOUSES_TOTAL_DESCRIPTION", "DEATHS_TOTAL_DESCRIPTION",
]
INT_FIELDS = {"YEAR", "MONTH", "DAY", "HOUR", "MINUTE"}
FLOAT_FIELDS = {"LATITUDE", "LONGITUDE", "EQ_MAGNITUDE", "EQ_DEPTH", "TS_INTENSITY"}

# Output columns of a parsed message, in order.
EVENT_COLUMNS = ["timestamp"] + [f.lower() for f in PAYLOAD_FIELDS]


def parse_messages(raw: DataFrame, keep: list[str] | None = None,
                   with_point: bool = True) -> DataFrame:
    """Decode broker records (``value`` bytes, ``timestamp``) into typed events.

    ``keep`` lists envelope or bookkeeping columns to carry along (such as
    ``partition`` and ``offset``). The record key is discarded. Works on batch
    and streaming DataFrames alike.
    """
    raw = with_computed(raw, {"_payload": C.decode_json(F.col("value"), PAYLOAD_FIELDS)})
    data, cols = F.col("_payload"), [F.col("timestamp")]
    for f in PAYLOAD_FIELDS:
        v = data[f]
        if f in INT_FIELDS:
            v = C.lenient_int(v)
        elif f in FLOAT_FIELDS:
            v = C.lenient_float(v)
        cols.append(v.alias(f.lower()))
    out = raw.select(*(keep or []), *cols)
    if with_point:
        out = out.withColumn("location_geometry",
                             geo.point(F.col("longitude"), F.col("latitude")))
    return out
