"""Scalar column derivations: lenient casts, time parts, bands and ordinal scales.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A decimal number, with an exponent or without.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(c: Column | str) -> Column:
    """The text if it is a decimal number, else NULL: no ``NaN``, ``inf``, ``12d`` or ``0x1p3``."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text)


def lenient_float(c: Column | str) -> Column:
    """Text to a 32-bit float; surrounding white space is ignored, bad text is NULL."""
    return _number(c).try_cast("float")


def lenient_int(c: Column | str) -> Column:
    """Text to an int holding the integer part of the number (``12.7`` gives 12).

    The text goes through double first, so ``12.0`` is accepted; bad text and
    values out of the int range are NULL.
    """
    return _number(c).try_cast("double").try_cast("int")


def parse_time(c: Column | str) -> Column:
    """ISO 8601 text to a timestamp; a zone or ``Z`` is honoured, none means UTC
    (the session zone), and unparseable text, or text without a full date, is NULL."""
    text = _col(c).cast("string")
    # Spark reads a time with a zone only if it has seconds.
    full = F.regexp_replace(text, r"([T ][0-9]{1,2}:[0-9]{1,2})(?![0-9:])", "$1:00")
    return F.when(text.rlike(r"^\s*[+-]?[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}"), full).try_cast("timestamp")


def year_of(c: Column | str) -> Column:
    return F.year(_col(c))


def decade_of(ts: Column | str) -> Column:
    """Calendar year rounded down to a multiple of ten, as a bigint."""
    return (F.floor(F.year(_col(ts)) / 10) * 10).cast("bigint")


def century_of(ts: Column | str) -> Column:
    """``20th`` for the years 1901 to 2000, ``21st`` for 2001 to 2100, else NULL."""
    y = F.year(_col(ts))
    return F.when(y.between(1901, 2000), F.lit("20th")).when(y.between(2001, 2100), F.lit("21st"))


def season_of(ts: Column | str) -> Column:
    """Meteorological-style season from month and day, ignoring hemisphere.

    Spring Mar 20 to Jun 20, Summer Jun 21 to Sep 22, Fall Sep 23 to Dec 21,
    Winter otherwise, including a NULL time.
    """
    md = F.month(_col(ts)) * 100 + F.dayofmonth(_col(ts))
    return (
        F.when(md.between(320, 620), F.lit("Spring"))
        .when(md.between(621, 922), F.lit("Summer"))
        .when(md.between(923, 1221), F.lit("Fall"))
        .otherwise(F.lit("Winter"))
    )


def day_offset(later: Column | str, earlier: Column | str) -> Column:
    """Difference in UTC calendar days (not 24-hour spans)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def band_label(c: Column | str, edges: Sequence[float], labels: Sequence[str],
               below: str | None = None) -> Column:
    """Label half-open bands ``[edges[i], edges[i+1])``; the last band is open.

    ``below`` labels values under the first edge; without it they are NULL.
    NULL input gives NULL.
    """
    if len(edges) != len(labels):
        raise ValueError("one label per lower edge")
    x = _col(c)
    expr = F.when(x >= F.lit(edges[-1]), F.lit(labels[-1]))
    for edge, label in zip(reversed(edges[:-1]), reversed(labels[:-1])):
        expr = expr.when(x >= F.lit(edge), F.lit(label))
    if below is not None:
        expr = expr.when(x < F.lit(edges[0]), F.lit(below))
    return expr


# Magnitude category scale: lower edges and labels; values under 5 are "5.0-".
MAGNITUDE_CATEGORY_EDGES = [5.0, 6.0, 7.0, 8.0, 9.0]
MAGNITUDE_CATEGORY_LABELS = ["5.0-5.9", "6.0-6.9", "7.0-7.9", "8.0-8.9", "9.0+"]
MAGNITUDE_CATEGORY_BELOW = "5.0-"

# Station count scale: lower edges and labels.
STATION_CATEGORY_EDGES = [1, 3, 6, 10, 20, 50, 100, 200]
STATION_CATEGORY_LABELS = ["1-2", "3-5", "6-9", "10-19", "20-49", "50-99", "100-199", "200+"]

# Magnitude range scale: lower edges, labels and the minimum group size per range.
MAGNITUDE_RANGE_EDGES = [0.0, 2.0, 4.0, 6.0, 8.0]
MAGNITUDE_RANGE_LABELS = ["0.0-1.9", "2.0-3.9", "4.0-5.9", "6.0-7.9", "8.0+"]
MAGNITUDE_RANGE_MIN_SUPPORT = [200, 100, 50, 10, 1]

# Tsunami damage and house-loss scales, codes 1 to 4 in order.
DAMAGE_LABELS = [
    "Limited (<$1 million)",
    "Moderate (~$1 to $5 million)",
    "Severe (~$5 to $24 million)",
    "Extreme (~$25 million or more)",
]
HOUSES_LABELS = [
    "Few (~1 to 50 houses)",
    "Some (~51 to 100 houses)",
    "Many (~101 to 1000 houses)",
    "Very Many (~1001 or more houses)",
]


def ordinal_encode(c: Column | str, labels: Sequence[str]) -> Column:
    """Exact label to its 1-based code; anything else (case or space variants too) is NULL."""
    arr = F.array(*[F.lit(s) for s in labels])
    return F.nullif(F.array_position(arr, _col(c)), F.lit(0)).cast("int")


def ordinal_decode(code: Column | str, labels: Sequence[str]) -> Column:
    """1-based code back to its label; NULL or out of range gives NULL."""
    arr = F.array(*[F.lit(s) for s in labels])
    return F.get(arr, _col(code).cast("int") - 1)


def rounded_mean_code(c: Column | str) -> Column:
    """Mean of ordinal codes rounded half up (2.5 gives 3), as an int."""
    return F.round(F.avg(_col(c)), 0).cast("int")


def json_text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


#: The field of an element put behind a payload: only one that is a single JSON value
#: leaves it second. It holds a hash of the payload, which no payload can hold itself.
END = "payload end"


def decode_json(value: Column | str, names: Sequence[str]) -> Column:
    """UTF-8 bytes to a struct of text fields taken by exact key name.

    Extra keys are ignored; a missing key, a key in another case or a payload
    that is not exactly one JSON object gives NULL fields.
    """
    text = _col(value).cast("string")
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]')), ArrayType(json_text_schema([*names, END])),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # A lambda's argument is evaluated once, however often its body names it.
    only = F.transform(F.array(parsed), lambda all: F.when(
        (F.size(all) == 2) & (F.get(all, F.lit(1))[END] == mark), F.get(all, F.lit(0)).dropFields(f"`{END}`")))
    return F.when(text.rlike(r"^\s*\{") & F.is_valid_utf8(text), F.get(only, F.lit(0)))


def is_json_object(value: Column | str) -> Column:
    """Whether bytes are UTF-8 text with exactly one JSON object, and white space at most."""
    return decode_json(value, ["any"]).isNotNull()
