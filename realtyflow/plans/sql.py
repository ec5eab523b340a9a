"""SQL restatements of the queries, written the literal way, for cross-checks.

Each constant states one query in plain SQL over the landing tables (views
named ``listing_feed``, ``area_stats``, ``coverage_points``): range joins
where the library computes cell indexes, full pair fan-out where it
aggregates first, cross joins with one-row statistics where it uses scalar
subqueries.  They run unchanged in DuckDB and serve as independent oracles in
the tests; they are not used by the library itself.
"""

# Silver listings: decimal-comma price repaired; anything but a plain number -> null.
_SILVER = """
silver_text AS (
  SELECT longitude, latitude, "Rooms", "Bedrooms",
         trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS p
  FROM listing_feed),
silver AS (
  SELECT longitude, latitude, "Rooms", "Bedrooms",
         CASE WHEN p = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(p AS DOUBLE) END AS price
  FROM silver_text)
"""

# The same with the agency, the listing and the time of its export.
EXPORTS = _SILVER.replace("SELECT longitude", "SELECT agency, listing_id, exported_at, longitude")

# Clean listings: three-sigma trim on price, then on rooms over the survivors.
_CLEAN = _SILVER + """,
price_stats AS (
  SELECT avg(v) AS m, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
  FROM (SELECT CASE WHEN NOT isnan(price) THEN price END AS v FROM silver)),
stage1 AS (
  SELECT silver.* FROM silver, price_stats
  WHERE lo < hi AND NOT isnan(price) AND price > m - 3 * s AND price < m + 3 * s),
room_stats AS (
  SELECT avg("Rooms") AS m, stddev_samp("Rooms") AS s, min("Rooms") AS lo, max("Rooms") AS hi FROM stage1),
clean AS (
  SELECT stage1.* FROM stage1, room_stats
  WHERE lo < hi AND "Rooms" > m - 3 * s AND "Rooms" < m + 3 * s)
"""

_AREAS = """
areas AS (
  SELECT longitude, latitude, total_rooms, total_bedrooms, population, median_income,
         median_house_value, ocean_proximity
  FROM area_stats
  WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND total_rooms IS NOT NULL AND NOT isnan(total_rooms)
    AND total_bedrooms IS NOT NULL AND NOT isnan(total_bedrooms)
    AND population IS NOT NULL AND NOT isnan(population)
    AND median_income IS NOT NULL AND NOT isnan(median_income)
    AND median_house_value IS NOT NULL AND NOT isnan(median_house_value)
    AND ocean_proximity IS NOT NULL)
"""

# The grid as an explicit table of 841 cells over the padded area extent.
GRID = _AREAS + """,
extent AS (
  SELECT CAST(floor(min(latitude)) AS DOUBLE) AS lat_lo, CAST(ceil(max(latitude)) + 1 AS DOUBLE) AS lat_hi,
         CAST(floor(min(longitude)) - 1 AS DOUBLE) AS lon_lo, CAST(ceil(max(longitude)) AS DOUBLE) AS lon_hi
  FROM areas),
edges AS (
  SELECT 'lat' AS axis, i, CASE WHEN i = 29 THEN lat_hi ELSE lat_lo + i * ((lat_hi - lat_lo) / 29.0) END AS e
  FROM extent, range(0, 30) r(i)
  UNION ALL
  SELECT 'lon', i, CASE WHEN i = 29 THEN lon_hi ELSE lon_lo + i * ((lon_hi - lon_lo) / 29.0) END
  FROM extent, range(0, 30) r(i)),
intervals AS (
  SELECT a.axis, a.i AS idx, a.e AS low, b.e AS high, (a.e + b.e) / 2 AS centre
  FROM edges a JOIN edges b ON a.axis = b.axis AND b.i = a.i + 1),
grid AS (
  SELECT CAST(la.idx * 29 + lo.idx + 1 AS INTEGER) AS district_number,
         la.low AS lat_low, la.high AS lat_high, lo.low AS lon_low, lo.high AS lon_high,
         la.centre AS district_plt_lat, lo.centre AS district_plt_lon
  FROM intervals la JOIN intervals lo ON la.axis = 'lat' AND lo.axis = 'lon')
"""

SILVER_LISTINGS_SQL = "WITH " + _SILVER + "SELECT * FROM silver"

SILVER_AREAS_SQL = "WITH " + _AREAS + "SELECT * FROM areas"

COMPLETE_LISTINGS_SQL = "WITH " + _SILVER + """
SELECT * FROM silver
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND "Rooms" IS NOT NULL AND "Bedrooms" IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND NOT isnan(longitude) AND NOT isnan(latitude)"""

LOCATED_LISTINGS_SQL = "WITH " + _SILVER + "SELECT * FROM silver WHERE longitude IS NOT NULL AND latitude IS NOT NULL"

PRICE_RANGE_FILTER_SQL = "WITH " + _SILVER + """
SELECT * FROM silver WHERE NOT isnan(price) AND price > 50000.0 AND price < 2000000.0"""

CLEAN_LISTINGS_SQL = "WITH " + _CLEAN + "SELECT * FROM clean"

PRICE_BY_ROOMS_SQL = "WITH " + _CLEAN + """
SELECT "Rooms", avg(price) AS mean_price FROM clean GROUP BY "Rooms" ORDER BY "Rooms" """

PRICE_BY_BEDROOMS_SQL = "WITH " + _CLEAN + """
SELECT "Bedrooms", avg(price) AS mean_price FROM clean GROUP BY "Bedrooms" ORDER BY "Bedrooms" NULLS FIRST"""

SUPPLY_BY_ROOMS_SQL = "WITH " + _CLEAN + """
SELECT "Rooms", count(*) AS count FROM clean GROUP BY "Rooms" ORDER BY "Rooms" DESC"""

SUPPLY_BY_BEDROOMS_SQL = "WITH " + _CLEAN + """
SELECT "Bedrooms", count(*) AS count FROM clean GROUP BY "Bedrooms" ORDER BY "Bedrooms" DESC NULLS LAST"""

VALUE_BY_PROXIMITY_SQL = "WITH " + _AREAS + """
SELECT ocean_proximity, avg(median_house_value) AS median_house_value
FROM areas GROUP BY ocean_proximity ORDER BY 2 DESC"""

DISTINCT_COVERAGE_POINTS_SQL = "SELECT DISTINCT longitude, latitude FROM coverage_points"

COVERAGE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT longitude, latitude FROM coverage_points WHERE agency = 'agency_a'),
     b AS (SELECT DISTINCT longitude, latitude FROM coverage_points WHERE agency = 'agency_b'),
     u AS (SELECT longitude, latitude FROM a UNION SELECT longitude, latitude FROM b)
SELECT (SELECT count(*) FROM coverage_points WHERE agency = 'agency_a') AS rows_a,
       (SELECT count(*) FROM coverage_points WHERE agency = 'agency_b') AS rows_b,
       (SELECT count(*) FROM coverage_points WHERE agency IN ('agency_a', 'agency_b')) AS union_rows,
       (SELECT count(*) FROM u) AS union_distinct,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS only_a,
       (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS only_b,
       (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS shared"""

KEY_COVERAGE_SQL = """
WITH scopes AS (SELECT * FROM (VALUES ('agency_a'), ('agency_b'), ('any')) s(scope)),
     covered AS (
       SELECT s.scope, count(*) AS n FROM scopes s, area_stats r
       WHERE EXISTS (SELECT 1 FROM coverage_points p
                     WHERE p.longitude = r.longitude AND p.latitude = r.latitude
                       AND NOT isnan(p.longitude) AND NOT isnan(p.latitude)
                       AND (s.scope = 'any' OR p.agency = s.scope))
       GROUP BY s.scope)
SELECT s.scope, (SELECT count(*) FROM area_stats) AS areas, coalesce(c.n, 0) AS covered,
       (SELECT count(*) FROM area_stats) - coalesce(c.n, 0) AS uncovered
FROM scopes s LEFT JOIN covered c USING (scope)"""

MOMENTS_SQL = "WITH " + _SILVER + """,
v AS (SELECT CASE WHEN NOT isnan(price) THEN price END AS price, CAST("Rooms" AS DOUBLE) AS rooms FROM silver)
SELECT 'price' AS "column", count(price) AS n, sum(price) AS total, avg(price) AS mean,
       stddev_pop(price) AS stddev_pop, stddev_samp(price) AS stddev_samp FROM v
UNION ALL
SELECT 'Rooms', count(rooms), sum(rooms), avg(rooms), stddev_pop(rooms), stddev_samp(rooms) FROM v"""

BOUNDING_BOX_SQL = "WITH " + _SILVER + "," + _AREAS + """
SELECT 'areas' AS source, CAST(floor(min(longitude)) AS BIGINT) AS lon_lo, CAST(ceil(max(longitude)) AS BIGINT) AS lon_hi,
       CAST(floor(min(latitude)) AS BIGINT) AS lat_lo, CAST(ceil(max(latitude)) AS BIGINT) AS lat_hi FROM areas
UNION ALL
SELECT 'listings', CAST(floor(min(longitude)) AS BIGINT), CAST(ceil(max(longitude)) AS BIGINT),
       CAST(floor(min(latitude)) AS BIGINT), CAST(ceil(max(latitude)) AS BIGINT)
FROM silver WHERE longitude IS NOT NULL AND latitude IS NOT NULL"""

GRID_BUILD_SQL = "WITH " + GRID + "SELECT * FROM grid"

AXIS_INTERVALS_SQL = "WITH " + GRID + "SELECT axis, CAST(idx AS INTEGER) AS idx, low, high, centre FROM intervals"

# Cell placement as a literal range join against the grid table.
GRID_ASSIGN_SQL = "WITH " + _CLEAN + "," + GRID + """
SELECT c.*, g.district_number FROM clean c
LEFT JOIN grid g ON c.latitude > g.lat_low AND c.latitude <= g.lat_high
                AND c.longitude > g.lon_low AND c.longitude <= g.lon_high"""

CELL_STATS_SQL = "WITH " + _CLEAN + "," + GRID + """
SELECT g.district_number, count(*) AS listings, avg(c.price) AS mean_price, max(c.price) AS max_price,
       min(c.price) AS min_price, avg(c.longitude) AS longitude, avg(c.latitude) AS latitude,
       g.district_plt_lat, g.district_plt_lon
FROM clean c JOIN grid g ON c.latitude > g.lat_low AND c.latitude <= g.lat_high
                        AND c.longitude > g.lon_low AND c.longitude <= g.lon_high
GROUP BY g.district_number, g.district_plt_lat, g.district_plt_lon"""

# Every complete (area, listing) pair of a cell, then the plain mean over the pairs.
_PLACED = "WITH " + _CLEAN + "," + GRID + """,
placed_areas AS (
  SELECT a.*, g.district_number FROM areas a JOIN grid g
    ON a.latitude > g.lat_low AND a.latitude <= g.lat_high AND a.longitude > g.lon_low AND a.longitude <= g.lon_high),
placed_listings AS (
  SELECT c.*, g.district_number FROM clean c JOIN grid g
    ON c.latitude > g.lat_low AND c.latitude <= g.lat_high AND c.longitude > g.lon_low AND c.longitude <= g.lon_high
  WHERE c."Bedrooms" IS NOT NULL AND NOT isnan(c.longitude) AND NOT isnan(c.latitude))
"""

COLOCATED_MEAN_SQL = _PLACED + """SELECT a.ocean_proximity, count(*) AS pairs, avg(l.price) AS mean_price
FROM placed_areas a JOIN placed_listings l USING (district_number)
GROUP BY a.ocean_proximity"""

COLOCATION_CELLS_SQL = _PLACED + """
, a AS (SELECT district_number, ocean_proximity, count(*) AS areas FROM placed_areas GROUP BY ALL),
l AS (SELECT district_number, count(*) AS listings, avg(price) AS mean_price FROM placed_listings GROUP BY ALL)
SELECT district_number, ocean_proximity, areas, listings, areas * listings AS pairs, mean_price
FROM a JOIN l USING (district_number)"""

BOX_FIGURE_RANKS_SQL = "WITH " + _CLEAN + """,
vals AS (
  SELECT 'before' AS stage, 'price' AS "column", price AS v FROM silver WHERE NOT isnan(price)
  UNION ALL SELECT 'before', 'Rooms', "Rooms" FROM silver WHERE "Rooms" IS NOT NULL
  UNION ALL SELECT 'after', 'price', price FROM clean
  UNION ALL SELECT 'after', 'Rooms', "Rooms" FROM clean),
q AS (
  SELECT stage, "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY ALL),
figures AS (
  SELECT stage, "column", 'q1' AS figure, q1 AS value FROM q
  UNION ALL SELECT stage, "column", 'median', median FROM q
  UNION ALL SELECT stage, "column", 'q3', q3 FROM q
  UNION ALL SELECT stage, "column", 'low_whisker', min(v) FROM vals JOIN q USING (stage, "column")
            WHERE v >= q1 - 1.5 * (q3 - q1) GROUP BY ALL
  UNION ALL SELECT stage, "column", 'high_whisker', max(v) FROM vals JOIN q USING (stage, "column")
            WHERE v <= q3 + 1.5 * (q3 - q1) GROUP BY ALL)
SELECT stage, "column", figure, value, count(*) FILTER (WHERE v < value) AS below,
       count(*) FILTER (WHERE v = value) AS equal, count(*) FILTER (WHERE v > value) AS above
FROM figures JOIN vals USING (stage, "column") GROUP BY ALL"""

WEEKLY_MARKET_REPORT_SQL = "WITH " + EXPORTS + """,
w AS (
  SELECT agency, listing_id, CAST(date_trunc('week', make_timestamp(epoch_us(exported_at))) AS DATE) AS week,
         min(price) FILTER (WHERE NOT isnan(price)) AS price
  FROM silver GROUP BY ALL),
firsts AS (SELECT agency, listing_id, min(week) AS week FROM w GROUP BY ALL),
earlier AS (
  SELECT w.agency, w.listing_id, w.week, arg_max(e.price, e.week) AS before
  FROM w JOIN w e ON e.agency = w.agency AND e.listing_id = w.listing_id AND e.week < w.week AND e.price IS NOT NULL
  GROUP BY ALL),
missing AS (
  SELECT p.agency, p.week + 7 AS week, count(*) AS gone
  FROM w p LEFT JOIN w n ON n.agency = p.agency AND n.listing_id = p.listing_id AND n.week = p.week + 7
  WHERE n.agency IS NULL GROUP BY ALL)
SELECT w.agency, w.week, count(*) AS on_sale, count(f.week) AS new, coalesce(any_value(gone), 0) AS gone,
       count(*) FILTER (WHERE price < before) AS cheaper, count(*) FILTER (WHERE price > before) AS dearer,
       median(price) AS median_price
FROM w LEFT JOIN firsts f ON f.agency = w.agency AND f.listing_id = w.listing_id AND f.week = w.week
LEFT JOIN earlier e ON e.agency = w.agency AND e.listing_id = w.listing_id AND e.week = w.week
LEFT JOIN missing m ON m.agency = w.agency AND m.week = w.week
GROUP BY w.agency, w.week"""

# Line audit of landing files: header lines are those equal to line 1; fields are counted
# by delimiters left after removing double-quoted sections.
LANDING_LINE_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM feed_lines),
t AS (SELECT l.*, s.feed, s.delimiter FROM l
      LEFT JOIN feed_specs s ON regexp_extract(l.file_name, '^(.*)/[^/]*$', 1) = s.folder),
h AS (SELECT file_name, line AS hl FROM t WHERE line_no = 1),
f AS (SELECT t.*, hl,
             length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
               - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), delimiter, '')) AS nd,
             length(regexp_replace(hl, '"[^"]*("|$)', '', 'g'))
               - length(replace(regexp_replace(hl, '"[^"]*("|$)', '', 'g'), delimiter, '')) AS hd
      FROM t LEFT JOIN h USING (file_name))
SELECT file_name, feed, count(*) AS lines,
       count(*) FILTER (WHERE line = hl) AS headers,
       count(*) FILTER (WHERE line <> hl AND line = '') AS empty,
       count(*) FILTER (WHERE line <> hl AND line <> '') AS data,
       count(*) FILTER (WHERE line <> hl AND line <> '' AND nd <> hd) AS malformed
FROM f GROUP BY file_name, feed"""

# Every clean listing on the grid against every area.
NEAREST_AREA_VALUES_SQL = "WITH " + _CLEAN + "," + GRID + """,
spots AS (SELECT DISTINCT longitude, latitude FROM clean, extent
  WHERE latitude > lat_lo AND latitude <= lat_hi AND longitude > lon_lo AND longitude <= lon_hi),
pairs AS (
  SELECT s.*, a.median_house_value AS v,
         2 * 6371.0088 * asin(least(1, sqrt(power(sin(radians(a.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(a.latitude)) * power(sin(radians(a.longitude - s.longitude) / 2), 2)))) AS km
  FROM spots s, areas a),
least_km AS (SELECT longitude, latitude, min(km) AS distance_km FROM pairs GROUP BY ALL),
nearest AS (
  SELECT longitude, latitude, distance_km, count(*) AS areas, avg(v) AS median_house_value
  FROM pairs JOIN least_km USING (longitude, latitude) WHERE km <= distance_km + 0.001 GROUP BY ALL)
SELECT longitude, latitude, "Rooms", "Bedrooms", price, distance_km, areas, median_house_value
FROM clean JOIN nearest USING (longitude, latitude)"""
