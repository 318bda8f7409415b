"""Reference SQL for the batch reports, written against a view ``quakes`` with the
prepared event columns, in the DuckDB dialect (an engine independent of Spark);
the tests compare each report with its statement over the same prepared rows.
"""

PLATE_STATISTICS_SQL = """
SELECT plate_name,
       COUNT(*) AS total_occurrences,
       AVG(magnitude) AS average_magnitude,
       MAX(magnitude) AS max_magnitude,
       COUNT(CASE WHEN magnitude >= 7 THEN 1 END) AS total_above_7,
       AVG(depth) AS average_depth,
       MAX(depth) AS max_depth
FROM quakes
WHERE type = 'earthquake' AND plate_name IS NOT NULL
GROUP BY plate_name
"""

YEARLY_EXPLOSION_COUNTS_SQL = """
SELECT CAST(EXTRACT(YEAR FROM time) AS INTEGER) AS year, type, COUNT(*) AS total_occurrences
FROM quakes
WHERE type IN ('sonic_boom', 'quarry blast', 'nuclear explosion', 'explosion')
GROUP BY 1, 2
"""

DECADE_MAGNITUDE_DISTRIBUTION_SQL = """
SELECT CAST(FLOOR(EXTRACT(YEAR FROM time) / 10.0) * 10 AS BIGINT) AS decade,
       COUNT(CASE WHEN magnitude >= 5 AND magnitude < 6 THEN 1 END) AS mag_5,
       COUNT(CASE WHEN magnitude >= 6 AND magnitude < 7 THEN 1 END) AS mag_6,
       COUNT(CASE WHEN magnitude >= 7 AND magnitude < 8 THEN 1 END) AS mag_7,
       COUNT(CASE WHEN magnitude >= 8 AND magnitude < 9 THEN 1 END) AS mag_8,
       COUNT(CASE WHEN magnitude >= 9 THEN 1 END) AS mag_9_plus
FROM quakes
WHERE type = 'earthquake' AND magnitude >= 5
GROUP BY 1
"""

SEASONAL_PLATE_ACTIVITY_SQL = """
WITH s AS (
  SELECT plate_name,
         CASE WHEN EXTRACT(MONTH FROM time) * 100 + EXTRACT(DAY FROM time) BETWEEN 320 AND 620 THEN 'Spring'
              WHEN EXTRACT(MONTH FROM time) * 100 + EXTRACT(DAY FROM time) BETWEEN 621 AND 922 THEN 'Summer'
              WHEN EXTRACT(MONTH FROM time) * 100 + EXTRACT(DAY FROM time) BETWEEN 923 AND 1221 THEN 'Fall'
              ELSE 'Winter' END AS season,
         magnitude
  FROM quakes WHERE type = 'earthquake'
), g AS (
  SELECT plate_name, season, COUNT(*) AS total_occurrences, AVG(magnitude) AS average_magnitude
  FROM s GROUP BY plate_name, season
)
SELECT plate_name, season, total_occurrences, average_magnitude,
       CAST(RANK() OVER (PARTITION BY plate_name ORDER BY total_occurrences DESC) AS INTEGER)
         AS season_rank
FROM g
"""

MAGNITUDE_DISTANCE_TO_PLATE_BOUNDARY_SQL = """
SELECT CASE WHEN magnitude >= 9 THEN '9.0+' WHEN magnitude >= 8 THEN '8.0-8.9'
            WHEN magnitude >= 7 THEN '7.0-7.9' WHEN magnitude >= 6 THEN '6.0-6.9'
            WHEN magnitude >= 5 THEN '5.0-5.9' ELSE '5.0-' END AS magnitude_category,
       COUNT(*) AS total_occurrences,
       AVG(magnitude) AS average_magnitude,
       AVG(distance_km) AS average_distance_km,
       STDDEV_SAMP(distance_km) AS stddev_distance_km
FROM quakes
WHERE type = 'earthquake' AND magnitude IS NOT NULL AND distance_km IS NOT NULL
GROUP BY 1
"""

STATIONS_ERROR_ANALYSIS_SQL = """
SELECT CASE WHEN num_stations >= 200 THEN '200+' WHEN num_stations >= 100 THEN '100-199'
            WHEN num_stations >= 50 THEN '50-99' WHEN num_stations >= 20 THEN '20-49'
            WHEN num_stations >= 10 THEN '10-19' WHEN num_stations >= 6 THEN '6-9'
            WHEN num_stations >= 3 THEN '3-5' ELSE '1-2' END AS station_category,
       COUNT(*) AS total_occurrences,
       AVG(num_stations) AS average_num_stations,
       AVG(magnitude_error) AS average_magnitude_error,
       AVG(depth_error) AS average_depth_error
FROM quakes
WHERE type = 'earthquake' AND num_stations > 0
GROUP BY 1
"""

MEASUREMENT_QUALITY_OVER_DECADES_SQL = """
SELECT CAST(FLOOR(EXTRACT(YEAR FROM time) / 10.0) * 10 AS BIGINT) AS decade,
       COUNT(*) AS total_occurrences,
       AVG(num_stations) AS average_num_stations,
       AVG(magnitude_error) AS average_magnitude_error,
       AVG(depth_error) AS average_depth_error,
       AVG(horizontal_error) AS average_horizontal_error
FROM quakes
WHERE type = 'earthquake'
GROUP BY 1
"""

MAGNITUDE_METHOD_COMPARISON_SQL = """
WITH g AS (
  SELECT CASE WHEN magnitude >= 8 THEN '8.0+' WHEN magnitude >= 6 THEN '6.0-7.9'
              WHEN magnitude >= 4 THEN '4.0-5.9' WHEN magnitude >= 2 THEN '2.0-3.9'
              ELSE '0.0-1.9' END AS magnitude_range,
         magnitude_type,
         COUNT(*) AS total_occurrences,
         AVG(magnitude_error) AS average_magnitude_error,
         STDDEV_SAMP(magnitude_error) AS stddev_magnitude_error
  FROM quakes
  WHERE type = 'earthquake' AND magnitude_type IS NOT NULL AND magnitude_error IS NOT NULL
    AND magnitude >= 0
  GROUP BY 1, 2
), k AS (
  SELECT * FROM g
  WHERE total_occurrences >= CASE magnitude_range WHEN '0.0-1.9' THEN 200 WHEN '2.0-3.9' THEN 100
                                 WHEN '4.0-5.9' THEN 50 WHEN '6.0-7.9' THEN 10 ELSE 1 END
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY magnitude_range
                               ORDER BY average_magnitude_error, magnitude_type) AS rn
  FROM k
)
SELECT magnitude_range, magnitude_type, total_occurrences, average_magnitude_error,
       stddev_magnitude_error
FROM r WHERE rn = 1
"""

CENTURY_EXTREME_EARTHQUAKES_SQL = """
WITH q AS (
  SELECT *, CASE WHEN EXTRACT(YEAR FROM time) BETWEEN 1901 AND 2000 THEN '20th'
                 WHEN EXTRACT(YEAR FROM time) BETWEEN 2001 AND 2100 THEN '21st' END AS century
  FROM quakes WHERE type = 'earthquake'
), d AS (
  SELECT century, depth AS maximum_depth, plate_name AS plate_max_depth, place AS place_max_depth,
         ROW_NUMBER() OVER (PARTITION BY century ORDER BY depth DESC NULLS LAST, id,
                            plate_name NULLS LAST) AS rn
  FROM q
), m AS (
  SELECT century, magnitude AS maximum_magnitude, plate_name AS plate_max_magnitude,
         place AS place_max_magnitude,
         ROW_NUMBER() OVER (PARTITION BY century ORDER BY magnitude DESC NULLS LAST, id,
                            plate_name NULLS LAST) AS rn
  FROM q
)
SELECT COALESCE(d.century, m.century) AS century, maximum_depth, plate_max_depth,
       place_max_depth, maximum_magnitude, plate_max_magnitude, place_max_magnitude
FROM (SELECT * FROM d WHERE rn = 1) d
FULL OUTER JOIN (SELECT * FROM m WHERE rn = 1) m ON d.century = m.century
"""

AFTERSHOCK_EVOLUTION_SQL = """
WITH e AS (
  SELECT id, time, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon, magnitude
  FROM quakes
  WHERE type = 'earthquake' AND time IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL
), m AS (SELECT * FROM e WHERE magnitude >= 7),
p AS (
  SELECT CAST(CAST(e.time AS DATE) - CAST(m.time AS DATE) AS INTEGER) AS day_diff,
         2 * 6371.008 * ASIN(SQRT(LEAST(1.0,
           POWER(SIN(RADIANS(e.lat - m.lat) / 2), 2) +
           COS(RADIANS(m.lat)) * COS(RADIANS(e.lat)) *
           POWER(SIN(RADIANS(e.lon - m.lon) / 2), 2)))) AS distance_km
  FROM m JOIN e
    ON CAST(e.time AS DATE) - CAST(m.time AS DATE) BETWEEN -3 AND 7
)
SELECT day_diff, COUNT(*) AS total_occurrences
FROM p
WHERE day_diff BETWEEN -3 AND 7 AND distance_km <= 100
GROUP BY day_diff
"""


# ---------------------------------------------------------------------------
# The same reports from the raw tables (views quake_catalog and plate_shapes):
# cleaning, outline parsing and even-odd location written independently in
# DuckDB SQL. Location is a range join of events to the edges spanning their
# latitude, with on-edge and ray-crossing tests per (event row, outline).

RAW_LOCATED_QUAKES_CTES = r"""
raw AS (
  SELECT *, ROW_NUMBER() OVER () AS rid FROM quake_catalog
),
clean AS (
  SELECT rid, id,
         CASE WHEN regexp_matches(trim(time), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
              THEN timezone('UTC', TRY_CAST(trim(time) AS TIMESTAMPTZ))
              ELSE TRY_CAST(trim(time) AS TIMESTAMP) END AS time,
         TRY_CAST(trim(latitude) AS FLOAT) AS latitude,
         TRY_CAST(trim(longitude) AS FLOAT) AS longitude,
         TRY_CAST(trim(depth) AS FLOAT) AS depth,
         TRY_CAST(trim(mag) AS FLOAT) AS magnitude,
         magType AS magnitude_type,
         TRY_CAST(trunc(TRY_CAST(trim(nst) AS DOUBLE)) AS INTEGER) AS num_stations,
         type,
         TRY_CAST(trim(horizontalError) AS FLOAT) AS horizontal_error,
         TRY_CAST(trim(depthError) AS FLOAT) AS depth_error,
         TRY_CAST(trim(magError) AS FLOAT) AS magnitude_error,
         place
  FROM raw
),
norm AS (
  SELECT ROW_NUMBER() OVER () AS rec, plate_name, wkt AS raw_wkt,
         regexp_replace(regexp_replace(upper(trim(wkt)), '\s+', ' ', 'g'),
                        ' ?([(),]) ?', '\1', 'g') AS t
  FROM plate_shapes WHERE wkt IS NOT NULL
),
shape AS (
  SELECT rec, plate_name, raw_wkt, t,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(t, '[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)? [-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?', 'P', 'g'),
           ',P', '', 'g'), '\(P\)', 'R', 'g'), ',R', '', 'g'), '\(R\)', 'G', 'g'), ',G', '', 'g') AS skeleton
  FROM norm
),
parts AS (
  SELECT rec, plate_name,
         CASE WHEN t LIKE 'MULTIPOLYGON%'
              THEN string_split_regex(regexp_replace(t, '^MULTIPOLYGON\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
              ELSE [regexp_replace(t, '^POLYGON\(\(|\)\)$', '', 'g')] END AS ps
  FROM shape WHERE skeleton IN ('POLYGONG', 'MULTIPOLYGON(G)')
),
rings_raw AS (
  SELECT rec, plate_name, UNNEST(string_split_regex(p, '\),\(')) AS ring_text
  FROM (SELECT rec, plate_name, UNNEST(ps) AS p FROM parts)
),
rings AS (
  SELECT rec, plate_name,
         list_transform(string_split(ring_text, ','), lambda v: {
           'x': TRY_CAST(split_part(v, ' ', 1) AS DOUBLE),
           'y': TRY_CAST(split_part(v, ' ', 2) AS DOUBLE)}) AS vs
  FROM rings_raw
),
dedup AS (
  SELECT rec, plate_name, list_filter(vs, lambda v, i: i = 1 OR v != vs[i - 1]) AS vs
  FROM rings
),
closed AS (
  SELECT rec, plate_name,
         CASE WHEN vs[-1] != vs[1] THEN list_append(vs, vs[1]) ELSE vs END AS vs
  FROM dedup
),
valid_recs AS (
  SELECT rec FROM closed GROUP BY rec
  HAVING bool_and(len(list_distinct(vs)) >= 3)
),
edges AS (
  SELECT c.rec, c.plate_name, c.vs[k].x AS x1, c.vs[k].y AS y1,
         c.vs[k + 1].x AS x2, c.vs[k + 1].y AS y2
  FROM (SELECT c.*, UNNEST(range(1, len(c.vs))) AS k
        FROM closed c JOIN valid_recs USING (rec)) c
),
pts AS (
  SELECT rid, CAST(longitude AS DOUBLE) AS px, CAST(latitude AS DOUBLE) AS py
  FROM clean WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
tests AS (
  SELECT p.rid, e.rec, e.plate_name,
         bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
                 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         SUM(CASE WHEN (y1 > py) != (y2 > py)
                   AND (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) > 0) = (y2 > y1)
                  THEN 1 ELSE 0 END) AS crossings
  FROM pts p JOIN edges e ON p.py >= least(e.y1, e.y2) AND p.py <= greatest(e.y1, e.y2)
  GROUP BY p.rid, e.rec, e.plate_name
),
covering AS (
  SELECT rid, rec, plate_name FROM tests WHERE on_edge OR crossings % 2 = 1
),
nearest AS (
  SELECT v.rid, v.rec,
         arg_min({'x': cx, 'y': cy}, [d2, cx, cy]) AS cp
  FROM (
    SELECT cv.rid, cv.rec, p.px, p.py,
           e.x1 + t * (e.x2 - e.x1) AS cx, e.y1 + t * (e.y2 - e.y1) AS cy,
           power(p.px - (e.x1 + t * (e.x2 - e.x1)), 2) + power(p.py - (e.y1 + t * (e.y2 - e.y1)), 2) AS d2
    FROM covering cv JOIN pts p USING (rid) JOIN edges e ON e.rec = cv.rec,
         LATERAL (SELECT CASE WHEN power(e.x2 - e.x1, 2) + power(e.y2 - e.y1, 2) > 0
                              THEN least(1.0, greatest(0.0,
                                   ((p.px - e.x1) * (e.x2 - e.x1) + (p.py - e.y1) * (e.y2 - e.y1))
                                   / (power(e.x2 - e.x1, 2) + power(e.y2 - e.y1, 2))))
                              ELSE 0.0 END AS t)
  ) v
  GROUP BY v.rid, v.rec
),
quakes AS (
  SELECT c.id, c.time, c.latitude, c.longitude, c.depth, c.magnitude, c.magnitude_type,
         c.num_stations, c.type, c.horizontal_error, c.depth_error, c.magnitude_error, c.place,
         cv.plate_name,
         CASE WHEN cv.rec IS NOT NULL THEN
           2 * 6371.008 * ASIN(SQRT(LEAST(1.0,
             POWER(SIN((RADIANS(n.cp.y) - RADIANS(CAST(c.latitude AS DOUBLE))) / 2), 2) +
             COS(RADIANS(CAST(c.latitude AS DOUBLE))) * COS(RADIANS(n.cp.y)) *
             POWER(SIN((RADIANS(n.cp.x) - RADIANS(CAST(c.longitude AS DOUBLE))) / 2), 2))))
         END AS distance_km
  FROM clean c
  LEFT JOIN covering cv ON cv.rid = c.rid
  LEFT JOIN nearest n ON n.rid = cv.rid AND n.rec = cv.rec
)
"""


def from_raw(report_sql: str) -> str:
    """A report statement over ``quakes`` rewritten to start from the raw tables."""
    return f"WITH {RAW_LOCATED_QUAKES_CTES} SELECT * FROM ({report_sql}) AS report"


CLEAN_CATALOG_SQL = (
    "WITH " + RAW_LOCATED_QUAKES_CTES.split("norm AS (")[0].rstrip().rstrip(",") +
    " SELECT id, time, latitude, longitude, depth, magnitude, magnitude_type, num_stations,"
    " type, horizontal_error, depth_error, magnitude_error, place FROM clean")

VIEW_AFTERSHOCK_CURVE_SQL = f"""
SELECT * FROM ({AFTERSHOCK_EVOLUTION_SQL}) AS a WHERE day_diff < 6
"""

VIEW_SEASON_TOTALS_SQL = f"""
SELECT season, CAST(SUM(total_occurrences) AS BIGINT) AS total_season_occurrences,
       AVG(average_magnitude) AS average_season_magnitude
FROM ({SEASONAL_PLATE_ACTIVITY_SQL}) AS s GROUP BY season
"""

VIEW_EXPLOSION_SERIES_SQL = YEARLY_EXPLOSION_COUNTS_SQL

LATE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT partition, "offset", timezone('UTC', timestamp) AS ts,
         ROW_NUMBER() OVER () AS pos
  FROM tsunami_messages
), w AS (
  SELECT *, MAX(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 10 SECOND AS watermark,
         time_bucket(INTERVAL 1 MINUTE, ts) AS window_start
  FROM m
)
SELECT partition, "offset", ts AS timestamp, window_start, watermark
FROM w WHERE window_start + INTERVAL 1 MINUTE <= watermark
"""

MINUTE_COUNTS_SQL = r"""
WITH m AS (
  SELECT timezone('UTC', timestamp) AS ts, ROW_NUMBER() OVER () AS pos FROM tsunami_messages
), w AS (
  SELECT *, MAX(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 10 SECOND AS watermark,
         time_bucket(INTERVAL 1 MINUTE, ts) AS window_start
  FROM m
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, COUNT(*) AS message_count
FROM w WHERE watermark IS NULL OR window_start + INTERVAL 1 MINUTE > watermark
GROUP BY window_start
"""

LATEST_VERSIONS_SQL = r"""
WITH c AS (
  SELECT id,
         CASE WHEN regexp_matches(trim(updated), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
              THEN timezone('UTC', TRY_CAST(trim(updated) AS TIMESTAMPTZ))
              ELSE TRY_CAST(trim(updated) AS TIMESTAMP) END AS updated,
         CASE WHEN regexp_matches(trim(time), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
              THEN timezone('UTC', TRY_CAST(trim(time) AS TIMESTAMPTZ))
              ELSE TRY_CAST(trim(time) AS TIMESTAMP) END AS time,
         TRY_CAST(trim(latitude) AS FLOAT) AS latitude,
         TRY_CAST(trim(longitude) AS FLOAT) AS longitude,
         TRY_CAST(trim(depth) AS FLOAT) AS depth,
         TRY_CAST(trim(mag) AS FLOAT) AS magnitude,
         magType AS magnitude_type,
         TRY_CAST(trunc(TRY_CAST(trim(nst) AS DOUBLE)) AS INTEGER) AS num_stations,
         type,
         TRY_CAST(trim(horizontalError) AS FLOAT) AS horizontal_error,
         TRY_CAST(trim(depthError) AS FLOAT) AS depth_error,
         TRY_CAST(trim(magError) AS FLOAT) AS magnitude_error,
         place
  FROM quake_catalog
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST) AS rn FROM c
)
SELECT id, updated, time, latitude, longitude, depth, magnitude, magnitude_type, num_stations,
       type, horizontal_error, depth_error, magnitude_error, place
FROM r WHERE rn = 1
"""


# Statements over the raw tables, by the name of the query they check.
RAW_TABLE_SQL = {
    "clean_catalog": CLEAN_CATALOG_SQL,
    "plate_statistics": from_raw(PLATE_STATISTICS_SQL),
    "yearly_explosion_counts": from_raw(YEARLY_EXPLOSION_COUNTS_SQL),
    "decade_magnitude_distribution": from_raw(DECADE_MAGNITUDE_DISTRIBUTION_SQL),
    "century_extreme_earthquakes": from_raw(CENTURY_EXTREME_EARTHQUAKES_SQL),
    "seasonal_plate_activity": from_raw(SEASONAL_PLATE_ACTIVITY_SQL),
    "magnitude_distance_to_plate_boundary": from_raw(MAGNITUDE_DISTANCE_TO_PLATE_BOUNDARY_SQL),
    "stations_error_analysis": from_raw(STATIONS_ERROR_ANALYSIS_SQL),
    "measurement_quality_over_decades": from_raw(MEASUREMENT_QUALITY_OVER_DECADES_SQL),
    "magnitude_method_comparison": from_raw(MAGNITUDE_METHOD_COMPARISON_SQL),
    "aftershock_evolution": from_raw(AFTERSHOCK_EVOLUTION_SQL),
    "view_aftershock_curve": from_raw(VIEW_AFTERSHOCK_CURVE_SQL),
    "view_season_totals": from_raw(VIEW_SEASON_TOTALS_SQL),
    "view_explosion_series": from_raw(VIEW_EXPLOSION_SERIES_SQL),
    "stream_late_messages": LATE_MESSAGES_SQL,
    "tsunami_minute_counts": MINUTE_COUNTS_SQL,
}


# Tsunami messages: payload fields by exact key, the per-record watermark rule.
MESSAGES_CTES = r"""
m AS (
  SELECT partition, "offset", timezone('UTC', timestamp) AS ts,
         ROW_NUMBER() OVER () AS pos,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM tsunami_messages
), p AS (
  SELECT *, json_extract_string(v, '$.ID') AS id,
         json_extract_string(v, '$.COUNTRY') AS country,
         json_extract_string(v, '$.REGION') AS region,
         json_extract_string(v, '$.CAUSE') AS cause,
         json_extract_string(v, '$.DAMAGE_TOTAL_DESCRIPTION') AS damage,
         json_extract_string(v, '$.HOUSES_TOTAL_DESCRIPTION') AS houses,
         TRY_CAST(trim(json_extract_string(v, '$.LATITUDE')) AS FLOAT) AS lat,
         TRY_CAST(trim(json_extract_string(v, '$.LONGITUDE')) AS FLOAT) AS lon,
         TRY_CAST(trim(json_extract_string(v, '$.TS_INTENSITY')) AS FLOAT) AS ts_intensity,
         MAX(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS watermark,
         time_bucket(INTERVAL 1 MINUTE, ts) AS window_start
  FROM m
), kept AS (
  SELECT * FROM p WHERE watermark IS NULL OR window_start + INTERVAL 1 MINUTE > watermark
)
"""

COUNTRY_CAUSES_SQL = f"""
WITH {MESSAGES_CTES}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, country, cause,
       COUNT(*) AS source_count
FROM kept GROUP BY window_start, country, cause
"""

REGION_DAMAGE_SQL = f"""
WITH {MESSAGES_CTES}, coded AS (
  SELECT *,
         list_position(['Limited (<$1 million)', 'Moderate (~$1 to $5 million)',
                        'Severe (~$5 to $24 million)', 'Extreme (~$25 million or more)'],
                       damage) AS d,
         list_position(['Few (~1 to 50 houses)', 'Some (~51 to 100 houses)',
                        'Many (~101 to 1000 houses)', 'Very Many (~1001 or more houses)'],
                       houses) AS h
  FROM kept
), g AS (
  SELECT window_start, region, COUNT(*) AS tsunami_count, COUNT(d) AS damage_reports,
         CAST(FLOOR(AVG(d) + 0.5) AS INTEGER) AS dm, COUNT(h) AS house_reports,
         CAST(FLOOR(AVG(h) + 0.5) AS INTEGER) AS hm
  FROM coded GROUP BY window_start, region
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, region, tsunami_count,
       damage_reports,
       ['Limited (<$1 million)', 'Moderate (~$1 to $5 million)',
        'Severe (~$5 to $24 million)', 'Extreme (~$25 million or more)'][dm]
         AS avg_damage_severity,
       house_reports,
       ['Few (~1 to 50 houses)', 'Some (~51 to 100 houses)',
        'Many (~101 to 1000 houses)', 'Very Many (~1001 or more houses)'][hm]
         AS avg_houses_severity
FROM g
"""

DEDUP_MESSAGES_SQL = f"""
WITH {MESSAGES_CTES}, r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY pos) AS rn FROM p
)
SELECT id, partition, "offset", ts AS timestamp FROM r WHERE rn = 1
"""

CAUSE_LEADERBOARD_SQL = f"""
WITH {MESSAGES_CTES}, g AS (
  SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, country, cause,
         COUNT(*) AS source_count
  FROM p GROUP BY window_start, country, cause
)
SELECT * FROM g
ORDER BY source_count DESC, window_start, country NULLS LAST, cause NULLS LAST
LIMIT 10
"""

RAW_TABLE_SQL.update({
    "tsunami_country_causes": COUNTRY_CAUSES_SQL,
    "tsunami_region_damage": REGION_DAMAGE_SQL,
    "stream_dedup_messages": DEDUP_MESSAGES_SQL,
    "tsunami_cause_leaderboard": CAUSE_LEADERBOARD_SQL,
})


# Messages located in the outline strictly containing their point.
MESSAGE_PLATES_CTES = RAW_LOCATED_QUAKES_CTES.rstrip() + ",\n" + MESSAGES_CTES.strip() + r""",
mtests AS (
  SELECT q.pos, e.rec, e.plate_name,
         bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
                 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         SUM(CASE WHEN (y1 > py) != (y2 > py)
                   AND (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) > 0) = (y2 > y1)
                  THEN 1 ELSE 0 END) AS crossings
  FROM (SELECT pos, CAST(lon AS DOUBLE) AS px, CAST(lat AS DOUBLE) AS py FROM p
        WHERE lat IS NOT NULL AND lon IS NOT NULL) q
  JOIN edges e ON q.py >= least(e.y1, e.y2) AND q.py <= greatest(e.y1, e.y2)
  GROUP BY q.pos, e.rec, e.plate_name
),
contained AS (
  SELECT p.*, t.plate_name
  FROM p LEFT JOIN (SELECT * FROM mtests WHERE NOT on_edge AND crossings % 2 = 1) t
    ON t.pos = p.pos
)
"""

PLATE_CONTAINED_SQL = f"""
WITH {MESSAGE_PLATES_CTES}
SELECT partition, "offset", id, plate_name FROM contained
"""

PLATE_INTENSITY_SQL = f"""
WITH {MESSAGE_PLATES_CTES}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, plate_name,
       COUNT(*) AS tsunami_count, MAX(ts_intensity) AS max_intensity,
       AVG(ts_intensity) AS avg_intensity
FROM contained
WHERE watermark IS NULL OR window_start + INTERVAL 1 MINUTE > watermark
GROUP BY window_start, plate_name
"""

PLATE_INTENSITY_BACKFILL_SQL = f"""
WITH {MESSAGE_PLATES_CTES}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, plate_name,
       COUNT(*) AS tsunami_count, MAX(ts_intensity) AS max_intensity,
       AVG(ts_intensity) AS avg_intensity
FROM contained
GROUP BY window_start, plate_name
"""

INTENSITY_LEADERBOARD_SQL = f"""
SELECT * FROM ({PLATE_INTENSITY_BACKFILL_SQL}) AS g
ORDER BY tsunami_count DESC, window_start, plate_name NULLS LAST
LIMIT 10
"""

RAW_TABLE_SQL.update({
    "tsunami_plate_contained": PLATE_CONTAINED_SQL,
    "tsunami_plate_intensity": PLATE_INTENSITY_SQL,
    "tsunami_plate_intensity_backfill": PLATE_INTENSITY_BACKFILL_SQL,
    "tsunami_intensity_leaderboard": INTENSITY_LEADERBOARD_SQL,
})


# Every record decoded: payload fields by exact key, numbers read leniently.
PARSE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT timezone('UTC', timestamp) AS timestamp,
         CASE WHEN json_valid(decode(value))
              THEN CASE WHEN json_type(decode(value)) = 'OBJECT' THEN decode(value) END
         END AS v
  FROM tsunami_messages
)
SELECT timestamp,
       json_extract_string(v, '$.ID') AS id,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$.YEAR')) AS DOUBLE)) AS INTEGER) AS year,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$.MONTH')) AS DOUBLE)) AS INTEGER) AS month,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$.DAY')) AS DOUBLE)) AS INTEGER) AS day,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$.HOUR')) AS DOUBLE)) AS INTEGER) AS hour,
       TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(v, '$.MINUTE')) AS DOUBLE)) AS INTEGER) AS minute,
       TRY_CAST(trim(json_extract_string(v, '$.LATITUDE')) AS FLOAT) AS latitude,
       TRY_CAST(trim(json_extract_string(v, '$.LONGITUDE')) AS FLOAT) AS longitude,
       json_extract_string(v, '$.LOCATION_NAME') AS location_name,
       json_extract_string(v, '$.COUNTRY') AS country,
       json_extract_string(v, '$.REGION') AS region,
       json_extract_string(v, '$.CAUSE') AS cause,
       json_extract_string(v, '$.EVENT_VALIDITY') AS event_validity,
       TRY_CAST(trim(json_extract_string(v, '$.EQ_MAGNITUDE')) AS FLOAT) AS eq_magnitude,
       TRY_CAST(trim(json_extract_string(v, '$.EQ_DEPTH')) AS FLOAT) AS eq_depth,
       TRY_CAST(trim(json_extract_string(v, '$.TS_INTENSITY')) AS FLOAT) AS ts_intensity,
       json_extract_string(v, '$.DAMAGE_TOTAL_DESCRIPTION') AS damage_total_description,
       json_extract_string(v, '$.HOUSES_TOTAL_DESCRIPTION') AS houses_total_description,
       json_extract_string(v, '$.DEATHS_TOTAL_DESCRIPTION') AS deaths_total_description
FROM m
"""

RAW_TABLE_SQL["parse_messages"] = PARSE_MESSAGES_SQL


TOP_CAUSE_BY_COUNTRY_SQL = f"""
WITH {MESSAGES_CTES}, g AS (
  SELECT window_start, country, cause, COUNT(*) AS source_count
  FROM kept GROUP BY window_start, country, cause
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start, country
                               ORDER BY source_count DESC, cause NULLS LAST) AS rn
  FROM g
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, country, cause,
       source_count
FROM r WHERE rn = 1
"""

PLATE_HISTORY_SQL = f"""
WITH {MESSAGE_PLATES_CTES}, eq AS (
  SELECT c.*, json_extract_string(v, '$.EQ_MAGNITUDE') AS mag_text,
         json_extract_string(v, '$.EQ_DEPTH') AS depth_text,
         MAX(ts) OVER (ORDER BY pos, plate_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS eq_watermark
  FROM contained c WHERE cause = 'Earthquake'
), g AS (
  SELECT window_start, plate_name, COUNT(*) AS count_1m,
         AVG(TRY_CAST(trim(mag_text) AS FLOAT)) AS avg_mag_1m,
         AVG(TRY_CAST(trim(depth_text) AS FLOAT)) AS avg_depth_1m
  FROM eq
  WHERE eq_watermark IS NULL OR window_start + INTERVAL 1 MINUTE > eq_watermark
  GROUP BY window_start, plate_name
), hist AS ({PLATE_STATISTICS_SQL})
SELECT g.window_start, g.window_start + INTERVAL 1 MINUTE AS window_end, g.plate_name,
       count_1m, avg_mag_1m, avg_depth_1m,
       h.total_occurrences AS hist_total, h.average_magnitude AS hist_avg_mag,
       h.max_magnitude AS hist_max_mag, h.total_above_7 AS hist_total_7_plus,
       h.average_depth AS hist_avg_depth, h.max_depth AS hist_max_depth
FROM g LEFT JOIN hist h ON h.plate_name = g.plate_name
"""

BOUNDARY_EDGES_SQL = RAW_LOCATED_QUAKES_CTES.split("rings_raw AS (")[0] + r"""
numbered_parts AS (
  SELECT rec, plate_name, UNNEST(ps) AS p, UNNEST(generate_series(1, len(ps))) AS part
  FROM parts
),
numbered_rings AS (
  SELECT rec, plate_name, part,
         UNNEST(string_split_regex(p, '\),\(')) AS ring_text,
         UNNEST(generate_series(0, len(string_split_regex(p, '\),\(')) - 1)) AS ring
  FROM numbered_parts
),
ring_vs AS (
  SELECT rec, plate_name, part, ring,
         list_transform(string_split(ring_text, ','), lambda v: {
           'x': TRY_CAST(split_part(v, ' ', 1) AS DOUBLE),
           'y': TRY_CAST(split_part(v, ' ', 2) AS DOUBLE)}) AS vs
  FROM numbered_rings
),
ring_dedup AS (
  SELECT rec, plate_name, part, ring,
         list_filter(vs, lambda v, i: i = 1 OR v != vs[i - 1]) AS vs
  FROM ring_vs
),
ring_closed AS (
  SELECT rec, plate_name, part, ring,
         CASE WHEN vs[-1] != vs[1] THEN list_append(vs, vs[1]) ELSE vs END AS vs
  FROM ring_dedup
),
good AS (
  SELECT rec FROM ring_closed GROUP BY rec HAVING bool_and(len(list_distinct(vs)) >= 3)
)
SELECT plate_name, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(k AS INTEGER) AS seq, vs[k].x AS x1, vs[k].y AS y1,
       vs[k + 1].x AS x2, vs[k + 1].y AS y2
FROM (SELECT r.*, UNNEST(range(1, len(r.vs))) AS k
      FROM ring_closed r JOIN good USING (rec)) e
"""
BOUNDARY_EDGES_SQL = "WITH " + BOUNDARY_EDGES_SQL.lstrip()

RAW_TABLE_SQL.update({
    "tsunami_top_cause_by_country": TOP_CAUSE_BY_COUNTRY_SQL,
    "tsunami_plate_history": PLATE_HISTORY_SQL,
    "plate_boundary_edges": BOUNDARY_EDGES_SQL,
})


# Aftershock pairs with both rows' details, for the pair-level variants.
AFTERSHOCK_PAIRS_SQL = """
WITH e AS (
  SELECT id, time, plate_name, magnitude, CAST(latitude AS DOUBLE) AS lat,
         CAST(longitude AS DOUBLE) AS lon
  FROM quakes
  WHERE type = 'earthquake' AND time IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL
), m AS (SELECT * FROM e WHERE magnitude >= 7),
p AS (
  SELECT m.id AS mainshock_id, m.plate_name AS mainshock_plate, e.id AS event_id,
         e.plate_name AS event_plate, e.magnitude AS event_magnitude,
         CAST(CAST(e.time AS DATE) - CAST(m.time AS DATE) AS INTEGER) AS day_diff,
         2 * 6371.008 * ASIN(SQRT(LEAST(1.0,
           POWER(SIN((RADIANS(e.lat) - RADIANS(m.lat)) / 2), 2) +
           COS(RADIANS(m.lat)) * COS(RADIANS(e.lat)) *
           POWER(SIN((RADIANS(e.lon) - RADIANS(m.lon)) / 2), 2)))) AS distance_km
  FROM m JOIN e
    ON CAST(e.time AS DATE) - CAST(m.time AS DATE) BETWEEN -3 AND 7
)
SELECT * FROM p WHERE distance_km <= 100
"""

AFTERSHOCK_NO_SELF_SQL = f"""
SELECT day_diff, COUNT(*) AS total_occurrences
FROM ({AFTERSHOCK_PAIRS_SQL}) AS p WHERE mainshock_id != event_id GROUP BY day_diff
"""

AFTERSHOCK_MEAN_MAGNITUDE_SQL = f"""
SELECT day_diff, COUNT(*) AS total_occurrences, AVG(event_magnitude) AS average_magnitude
FROM ({AFTERSHOCK_PAIRS_SQL}) AS p GROUP BY day_diff
"""

AFTERSHOCKS_PER_MAINSHOCK_SQL = f"""
WITH p AS ({AFTERSHOCK_PAIRS_SQL}),
top AS (
  SELECT id AS mainshock_id, MAX(magnitude) AS max_magnitude FROM quakes
  WHERE type = 'earthquake' AND magnitude >= 7 GROUP BY id
)
SELECT p.mainshock_id, t.max_magnitude,
       COUNT(DISTINCT CASE WHEN day_diff < 0 AND event_id != p.mainshock_id THEN event_id END)
         AS foreshocks,
       COUNT(DISTINCT CASE WHEN day_diff = 0 AND event_id != p.mainshock_id THEN event_id END)
         AS same_day,
       COUNT(DISTINCT CASE WHEN day_diff > 0 AND event_id != p.mainshock_id THEN event_id END)
         AS aftershocks
FROM p LEFT JOIN top t ON t.mainshock_id = p.mainshock_id
GROUP BY p.mainshock_id, t.max_magnitude
"""

PEAK_YEAR_SQL = """
SELECT CAST(EXTRACT(YEAR FROM time) AS INTEGER) AS year, COUNT(*) AS total_occurrences
FROM quakes
WHERE type = 'earthquake' AND plate_name IS NOT NULL AND magnitude > 7
GROUP BY 1
ORDER BY total_occurrences DESC, year NULLS LAST
LIMIT 1
"""

RAW_TABLE_SQL.update({
    "aftershock_pairs": from_raw(AFTERSHOCK_PAIRS_SQL),
    "aftershock_evolution_no_self": from_raw(AFTERSHOCK_NO_SELF_SQL),
    "aftershock_mean_magnitude": from_raw(AFTERSHOCK_MEAN_MAGNITUDE_SQL),
    "aftershocks_per_mainshock": from_raw(AFTERSHOCKS_PER_MAINSHOCK_SQL),
    "peak_year": from_raw(PEAK_YEAR_SQL),
})


# Outline validity, parts, holes and even-odd area (slabs between all vertex and
# crossing abscissae; inside each slab the spanning edges pair off by height).
OUTLINES_SQL = BOUNDARY_EDGES_SQL.split("SELECT plate_name, CAST(part AS INTEGER)")[0].rstrip() \
    + r""",
e AS (
  SELECT r.rec, r.vs[k].x AS x1, r.vs[k].y AS y1, r.vs[k + 1].x AS x2, r.vs[k + 1].y AS y2
  FROM (SELECT r.*, UNNEST(range(1, len(r.vs))) AS k
        FROM ring_closed r JOIN good USING (rec)) r
),
cr AS (
  SELECT a.rec,
         ((b.x1 - a.x1) * (b.y2 - b.y1) - (b.y1 - a.y1) * (b.x2 - b.x1)) / d AS t,
         ((b.x1 - a.x1) * (a.y2 - a.y1) - (b.y1 - a.y1) * (a.x2 - a.x1)) / d AS u,
         a.x1, a.x2
  FROM e a JOIN e b ON a.rec = b.rec,
       LATERAL (SELECT (a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1) AS d)
  WHERE d != 0
),
xs AS (
  SELECT DISTINCT rec, x FROM (
    SELECT rec, x1 AS x FROM e
    UNION ALL
    SELECT rec, x1 + t * (x2 - x1) AS x FROM cr WHERE t > 0 AND t < 1 AND u > 0 AND u < 1)
),
slabs AS (
  SELECT rec, x AS xa, LEAD(x) OVER (PARTITION BY rec ORDER BY x) AS xb FROM xs
),
spans AS (
  SELECT s.rec, s.xa,
         e.y1 + ((s.xa + s.xb) / 2 - e.x1) * (e.y2 - e.y1) / (e.x2 - e.x1) AS ym,
         ((e.y1 + (s.xa - e.x1) * (e.y2 - e.y1) / (e.x2 - e.x1)) +
          (e.y1 + (s.xb - e.x1) * (e.y2 - e.y1) / (e.x2 - e.x1))) / 2 * (s.xb - s.xa) AS trap
  FROM slabs s JOIN e ON e.rec = s.rec AND e.x1 != e.x2
       AND least(e.x1, e.x2) <= s.xa AND greatest(e.x1, e.x2) >= s.xb
  WHERE s.xb IS NOT NULL
),
area AS (
  SELECT rec, SUM(CASE WHEN k % 2 = 0 THEN trap ELSE -trap END) AS area_deg2
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY rec, xa ORDER BY ym) AS k FROM spans)
  GROUP BY rec
),
shape_counts AS (
  SELECT rec, COUNT(DISTINCT part) AS parts, COUNT(*) - COUNT(DISTINCT part) AS holes
  FROM ring_closed GROUP BY rec
),
shape_rows AS (
  SELECT p.plate_name, p.wkt, sh.rec, sh.skeleton
  FROM plate_shapes p
  LEFT JOIN shape sh ON sh.plate_name IS NOT DISTINCT FROM p.plate_name AND sh.raw_wkt = p.wkt
)
SELECT a.plate_name,
       g.rec IS NOT NULL AS valid,
       CASE WHEN g.rec IS NOT NULL THEN CAST(c.parts AS INTEGER) END AS parts,
       CASE WHEN g.rec IS NOT NULL THEN CAST(c.holes AS INTEGER) END AS holes,
       CASE WHEN g.rec IS NOT NULL THEN COALESCE(ar.area_deg2, 0.0) END AS area_deg2,
       CASE WHEN a.wkt IS NULL THEN 'missing outline text'
            WHEN a.skeleton NOT IN ('POLYGONG', 'MULTIPOLYGON(G)') THEN 'malformed outline text'
            WHEN g.rec IS NULL THEN 'ring with fewer than 3 distinct vertices' END AS error
FROM shape_rows a
LEFT JOIN good g ON g.rec = a.rec
LEFT JOIN shape_counts c ON c.rec = a.rec
LEFT JOIN area ar ON ar.rec = a.rec
"""

RAW_TABLE_SQL["load_plate_outlines"] = "WITH " + OUTLINES_SQL.split("WITH ", 1)[1]
