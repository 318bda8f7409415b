"""Polygon tables: WKT parsing and repair, boundary edges, areas and point location.

A polygon record is stored as nested arrays (parts, rings, vertices) of
``struct<x, y>`` plus a flat array of its boundary edges. Interiors follow the
even-odd rule over all rings of a record, so holes, multipart records and
self-crossing rings need no special case: a bow-tie ring covers both loops.

Locating points never shuffles the point table: the edges are grouped by
latitude strip into a small index that is broadcast (its size is checked), each
point joins the one strip it falls in and tests only that strip's edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from seisflow.functions import geo
from seisflow.operators.relational import bounded_broadcast, fits

# Numbers and coordinate pairs as they appear in outline text.
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = _NUM + " " + _NUM

# Default strip height of the point-location index, in degrees.
STRIP_DEGREES = 1.0


def _normalise(wkt: Column) -> Column:
    """Upper-case, no blanks around brackets and commas, single blanks elsewhere."""
    t = F.upper(F.trim(F.regexp_replace(wkt, r"\s+", " ")))
    return F.regexp_replace(t, r" ?([(),]) ?", "$1")


def _well_formed(norm: Column) -> Column:
    """Structure check by successive linear rewrites (no nested repetition).

    Pairs become P, rings (P,P,...) become R, polygons (R,...) become G; the text
    is valid when it reduces to POLYGONG or MULTIPOLYGON(G).
    """
    s = F.regexp_replace(norm, _PAIR, "P")
    s = F.regexp_replace(s, ",P", "")
    s = F.regexp_replace(s, r"\(P\)", "R")
    s = F.regexp_replace(s, ",R", "")
    s = F.regexp_replace(s, r"\(R\)", "G")
    s = F.regexp_replace(s, ",G", "")
    return s.isin("POLYGONG", "MULTIPOLYGON(G)")


def _dedup_ring(ring: Column) -> Column:
    """Drop consecutive repeated vertices (``ring`` must be a lambda variable)."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.get(ring, i - 1)))


def _close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring is open (``ring`` a lambda variable)."""
    return F.when(F.element_at(ring, -1) != F.get(ring, 0),
                  F.concat(ring, F.array(F.get(ring, 0)))).otherwise(ring)


def parse_outlines(df: DataFrame, name_col: str = "plate_name", wkt_col: str = "wkt",
                   keep: bool = True) -> DataFrame:
    """Parse and repair a table of POLYGON / MULTIPOLYGON text.

    Returns one row per input row with ``rec_id`` (a stable hash of name and
    text), ``plate_name``, ``valid``, ``error``, ``parts``, ``holes`` and
    ``rings`` (``array<array<array<struct<x,y>>>>``, cleaned; NULL when invalid).
    Invalid records (NULL text, text that does not parse, a ring with fewer
    than three distinct vertices) keep their row with an error message.

    Each stage is its own projection and every nested step works on lambda
    variables, so no large array expression is ever copied into several places.
    With ``keep`` the result is persisted: an outline table has one row per
    outline record (it does not grow with the events) and every spatial step
    reads it several times, so it is parsed once and later plans start from
    the cached rows instead of re-planning the parse.
    """
    text = df.select(
        F.xxhash64(F.col(name_col), F.coalesce(F.col(wkt_col), F.lit(""))).alias("rec_id"),
        F.col(name_col).alias("plate_name"),
        F.col(wkt_col).isNull().alias("_missing"),
        _normalise(F.col(wkt_col)).alias("_norm"))
    checked = text.withColumn("_syntax_ok", _well_formed(F.col("_norm")))
    norm = F.col("_norm")
    multi = norm.startswith("MULTIPOLYGON")
    inner = F.when(multi, F.regexp_replace(norm, r"^MULTIPOLYGON\(\(\(|\)\)\)$", "")).otherwise(
        F.regexp_replace(norm, r"^POLYGON\(\(|\)\)$", ""))
    parts_text = F.when(multi, F.split(inner, r"\)\),\(\(")).otherwise(F.array(inner))
    raw = checked.withColumn("_parts", F.when(F.col("_syntax_ok"), parts_text)).drop("_norm")
    raw = raw.withColumn("_raw", F.transform("_parts", lambda p: F.transform(
        F.split(p, r"\),\("), lambda r: F.transform(F.split(r, ","), lambda v: F.struct(
            F.split(v, " ").getItem(0).try_cast("double").alias("x"),
            F.split(v, " ").getItem(1).try_cast("double").alias("y")))))).drop("_parts")
    deduped = raw.withColumn("_dedup", F.transform(
        "_raw", lambda p: F.transform(p, _dedup_ring))).drop("_raw")
    closed = deduped.withColumn("_rings", F.transform(
        "_dedup", lambda p: F.transform(p, _close_ring))).drop("_dedup")
    too_small = F.exists(F.flatten(F.col("_rings")), lambda r: F.size(F.array_distinct(r)) < 3)
    error = (
        F.when(F.col("_missing"), F.lit("missing outline text"))
        .when(~F.col("_syntax_ok"), F.lit("malformed outline text"))
        .when(too_small, F.lit("ring with fewer than 3 distinct vertices"))
    )
    staged = closed.withColumn("error", error)
    valid = F.col("error").isNull()
    out = staged.select(
        "rec_id", "plate_name", valid.alias("valid"),
        F.when(valid, F.size("_rings")).cast("int").alias("parts"),
        F.when(valid, F.aggregate(F.col("_rings"), F.lit(0),
                                  lambda acc, p: acc + F.size(p) - 1)).cast("int").alias("holes"),
        F.when(valid, F.col("_rings")).alias("rings"),
        "error",
    )
    return out.persist(StorageLevel.MEMORY_AND_DISK) if keep else out


def ring_edges(rings: Column) -> Column:
    """All edges of a record as ``array<struct<part, ring, seq, x1, y1, x2, y2>>``.

    part counts from 1, ring is 0 for the outer ring and 1, 2, ... for holes, seq
    counts each ring's edges from 1 starting at its first vertex.
    """
    per_part = F.transform(rings, lambda p, pi: F.transform(p, lambda r, ri: F.transform(
        F.slice(r, 1, F.size(r) - 1), lambda v, vi: F.struct(
            (pi + 1).cast("int").alias("part"), ri.cast("int").alias("ring"),
            (vi + 1).cast("int").alias("seq"),
            v["x"].alias("x1"), v["y"].alias("y1"),
            F.get(r, vi + 1)["x"].alias("x2"), F.get(r, vi + 1)["y"].alias("y2")))))
    return F.flatten(F.flatten(per_part))


def with_edges(outlines: DataFrame) -> DataFrame:
    """Valid records only, with their boundary edge array as ``edges``."""
    return outlines.filter("valid").withColumn("edges", ring_edges(F.col("rings")))


def boundary_edges(outlines: DataFrame) -> DataFrame:
    """One row per boundary edge of every valid record, holes included."""
    return (with_edges(outlines)
            .select("rec_id", "plate_name", F.explode("edges").alias("e"))
            .select("rec_id", "plate_name", "e.part", "e.ring", "e.seq",
                    "e.x1", "e.y1", "e.x2", "e.y2"))


def strip_index(outlines: DataFrame, strip_deg: float = STRIP_DEGREES) -> DataFrame:
    """Edges grouped by latitude strip: one row per strip holding, for every
    record with an edge in it, that record's edges in the strip.

    A point can only be inside or on a record whose boundary reaches its own
    latitude, so testing the point's strip is exact. The table grows with the
    outline detail, never with the number of points.
    """
    e = boundary_edges(outlines)
    lo = F.floor(F.least("y1", "y2") / strip_deg)
    hi = F.floor(F.greatest("y1", "y2") / strip_deg)
    seg = F.struct("x1", "y1", "x2", "y2")
    return (e.select("rec_id", "plate_name", seg.alias("seg"),
                     F.explode(F.sequence(lo, hi)).alias("strip"))
            .groupBy("strip", "rec_id", "plate_name")
            .agg(F.collect_list("seg").alias("edges"))
            .groupBy("strip")
            .agg(F.collect_list(F.struct("rec_id", "plate_name", "edges")).alias("cands")))


def cell_index(strips: DataFrame, strip_deg: float = STRIP_DEGREES) -> DataFrame:
    """``strip_index`` cut into cells as wide as a strip is high.

    A cell holds the records that reach it within its strip, with their edges there and to its
    right: those to its left can't touch a ray that leaves a point of the cell to the right.
    """
    column = F.sequence(F.floor(F.array_min(F.transform("c.edges", lambda e: F.least(e["x1"], e["x2"]))) / strip_deg),
                        F.floor(F.array_max(F.transform("c.edges", lambda e: F.greatest(e["x1"], e["x2"]))) / strip_deg))
    near = F.filter("c.edges", lambda e: F.greatest(e["x1"], e["x2"]) >= F.col("column") * strip_deg)
    return (strips.select("strip", F.explode("cands").alias("c")).withColumn("column", F.explode(column))
            .groupBy("strip", "column").agg(F.collect_list(F.struct("c.rec_id", "c.plate_name", near.alias("edges")))
                                            .alias("cands")))


def locate_points(points: DataFrame, outlines: DataFrame, px: str, py: str,
                  mode: str = "covers", strip_deg: float = STRIP_DEGREES,
                  keep_rec_id: bool = False, max_index_edges: int = 2_000_000) -> DataFrame:
    """Left point-in-polygon join.

    ``mode="covers"`` includes the boundary (a point on a shared edge gets one
    row per record), ``mode="contains"`` excludes it (a point on an edge gets
    none from that record). A point with a NULL coordinate or in no record keeps
    one row with a NULL ``plate_name``. ``px``/``py`` are double columns.

    Points and outlines meet by cells of a grid, so a point is tested against few records. An
    index of up to ``max_index_edges`` edges is broadcast; if only the one without columns is
    so small, that is taken.
    """
    test = geo.covers_point if mode == "covers" else geo.contains_point
    edges = F.aggregate("cands", F.lit(0), lambda a, c: a + F.size(c["edges"]))
    strips, small = fits(strip_index(outlines, strip_deg), max_index_edges, edges)
    x, y = F.col(px), F.col(py)
    cells, few = cell_index(strips, strip_deg), False
    if small:
        cells, few = fits(cells, max_index_edges, edges)
    met = F.floor(y / strip_deg) == F.col("strip")
    if small and not few:
        index = F.broadcast(strips)
    else:
        index, met = F.broadcast(cells) if few else cells.hint("merge"), met & (F.floor(x / strip_deg) == F.col("column"))
    joined = points.join(index, met, "left")
    hits = F.filter(F.col("cands"), lambda c: test(c["edges"], x, y))
    out = joined.withColumn("_hit", F.explode_outer(hits)).drop("strip", "column", "cands")
    cols = [c for c in points.columns] + [F.col("_hit.plate_name").alias("plate_name")]
    if keep_rec_id:
        cols.append(F.col("_hit.rec_id").alias("rec_id"))
    return out.select(*cols)


def boundary_distance(located: DataFrame, outlines: DataFrame, px: str, py: str,
                      rec_col: str = "rec_id", out_col: str = "distance_km",
                      max_outline_edges: int = 2_000_000) -> DataFrame:
    """Great-circle km from each point to the planar-closest point of its own
    record's boundary (all rings); NULL without a record. Broadcast, no shuffle."""
    recs = bounded_broadcast(
        with_edges(outlines).select(F.col("rec_id").alias("_rid"),
                                    F.col("edges").alias("_edges"), geo.spans(F.col("edges")).alias("_spans")),
        max_outline_edges, F.size("_edges"))
    j = located.join(recs, located[rec_col] == recs["_rid"], "left")
    x, y = F.col(px), F.col(py)
    # Staged: the winning edge, then its closest point and the sphere distance
    # as plain expressions.
    j = j.withColumn("_nth", geo.nearest_span(F.col("_spans"), x, y))
    j = j.withColumn("_near", F.element_at("_edges", F.col("_nth")))
    j = j.withColumn("_cp", geo.closest_on_segment(F.col("_near"), x, y))
    # A plain projection, so reports that do not read the distance prune it.
    # Callers that filter on it should read it through ``with_computed``.
    return j.withColumn(out_col, geo.sphere_km(x, y, F.col("_cp.x"), F.col("_cp.y"))) \
            .drop("_rid", "_edges", "_spans", "_nth", "_near", "_cp")


def even_odd_area(outlines: DataFrame) -> DataFrame:
    """Planar area (square degrees) of each valid record under the even-odd rule.

    Slab decomposition: cut the plane into vertical slabs at every vertex and
    every crossing of two edges of the record; inside a slab the edges do not
    cross, so sorting them by height and pairing them off (1st-2nd, 3rd-4th, ...)
    gives the inside exactly. Self-crossing rings therefore count every loop.
    """
    e = boundary_edges(outlines).select("rec_id", "x1", "y1", "x2", "y2")
    a = e.alias("a")
    b = e.alias("b")
    # Proper crossings of two edges of the same record add slab boundaries.
    d = (F.col("a.x2") - F.col("a.x1")) * (F.col("b.y2") - F.col("b.y1")) - \
        (F.col("a.y2") - F.col("a.y1")) * (F.col("b.x2") - F.col("b.x1"))
    t = ((F.col("b.x1") - F.col("a.x1")) * (F.col("b.y2") - F.col("b.y1")) -
         (F.col("b.y1") - F.col("a.y1")) * (F.col("b.x2") - F.col("b.x1"))) / d
    u = ((F.col("b.x1") - F.col("a.x1")) * (F.col("a.y2") - F.col("a.y1")) -
         (F.col("b.y1") - F.col("a.y1")) * (F.col("a.x2") - F.col("a.x1"))) / d
    crossings = (a.join(b, F.col("a.rec_id") == F.col("b.rec_id"))
                 .filter(d != 0)
                 .select(F.col("a.rec_id").alias("rec_id"), t.alias("t"), u.alias("u"),
                         (F.col("a.x1") + t * (F.col("a.x2") - F.col("a.x1"))).alias("x"))
                 .filter("t > 0 and t < 1 and u > 0 and u < 1")
                 .select("rec_id", "x"))
    xs = (e.select("rec_id", F.col("x1").alias("x"))
          .unionByName(crossings).distinct())
    slabs = (xs.withColumn("xb", F.lead("x").over(Window.partitionBy("rec_id").orderBy("x")))
             .filter(F.col("xb").isNotNull())
             .select("rec_id", F.col("x").alias("xa"), "xb"))
    s = slabs.alias("s")
    ed = e.filter("x1 != x2").alias("e")
    lo = F.least("e.x1", "e.x2")
    hi = F.greatest("e.x1", "e.x2")

    def y_at(xv: Column) -> Column:
        return F.col("e.y1") + (xv - F.col("e.x1")) * (F.col("e.y2") - F.col("e.y1")) / \
            (F.col("e.x2") - F.col("e.x1"))

    spans = (s.join(ed, (F.col("s.rec_id") == F.col("e.rec_id")) &
                    (lo <= F.col("s.xa")) & (hi >= F.col("s.xb")))
             .select(F.col("s.rec_id").alias("rec_id"), "s.xa", "s.xb",
                     y_at((F.col("s.xa") + F.col("s.xb")) / 2).alias("ym"),
                     ((y_at(F.col("s.xa")) + y_at(F.col("s.xb"))) / 2 *
                      (F.col("s.xb") - F.col("s.xa"))).alias("trap")))
    order = F.row_number().over(Window.partitionBy("rec_id", "xa").orderBy("ym"))
    signed = spans.withColumn("k", order).select(
        "rec_id", F.when(F.col("k") % 2 == 0, F.col("trap")).otherwise(-F.col("trap")).alias("v"))
    return signed.groupBy("rec_id").agg(F.sum("v").alias("area_deg2"))
