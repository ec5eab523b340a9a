"""SQL restatements of the queries that follow listings over time, written the literal way, for cross-checks."""

from realtyflow.plans.sql import CELL_STATS_SQL, EXPORTS, GRID

# The newest state of every listing: the first row, nulls last, of its latest export.
CURRENT_STOCK_SQL = "WITH " + EXPORTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agency, listing_id ORDER BY exported_at DESC, longitude NULLS LAST,
           latitude NULLS LAST, "Rooms" NULLS LAST, "Bedrooms" NULLS LAST, price NULLS LAST) AS place,
         min(exported_at) OVER (PARTITION BY agency, listing_id) AS first_exported_at
  FROM silver)
SELECT agency, listing_id, first_exported_at, exported_at, longitude, latitude, "Rooms", "Bedrooms", price
FROM ranked WHERE place = 1"""

HOMES_AT_BOTH_AGENCIES_SQL = "WITH stock AS (" + CURRENT_STOCK_SQL + """),
usable AS (
  SELECT * FROM stock
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND "Rooms" IS NOT NULL AND "Bedrooms" IS NOT NULL
    AND price > 0 AND NOT isnan(price) AND NOT (longitude = -121.47 AND latitude = 37.83) AND NOT (longitude = 0 AND latitude = 0)),
pairs AS (
  SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, a.price AS price_a, b.price AS price_b,
         2 * 6371008.8 * asin(least(1, sqrt(power(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM usable a JOIN usable b USING ("Rooms", "Bedrooms")
  WHERE a.agency = 'agency_a' AND b.agency = 'agency_b' AND 20 * abs(a.price - b.price) <= greatest(a.price, b.price)),
near AS (
  SELECT *, count(*) OVER (PARTITION BY listing_a) AS of_a, count(*) OVER (PARTITION BY listing_b) AS of_b
  FROM pairs WHERE distance_m <= 100)
SELECT listing_a, listing_b, distance_m, price_a, price_b FROM near WHERE of_a = 1 AND of_b = 1"""

_WEEK = "CAST(date_trunc('week', make_timestamp(epoch_us(exported_at))) AS DATE)"

TIME_ON_MARKET_SQL = f"""
WITH spans AS (SELECT agency, listing_id, min({_WEEK}) AS first, max({_WEEK}) AS last FROM listing_feed GROUP BY ALL),
ends AS (SELECT agency, max(last) AS fin FROM spans GROUP BY ALL),
stays AS (SELECT agency, (last - first) / 7 + 1 AS weeks, last = fin AS still FROM spans JOIN ends USING (agency)),
counts AS (SELECT agency, CAST(weeks AS INT) AS weeks, count(*) FILTER (WHERE NOT still) AS gone, count(*) FILTER (WHERE still) AS still
           FROM stays GROUP BY ALL),
risk AS (SELECT c.agency, c.weeks, c.gone, c.still, sum(d.gone + d.still) AS at_risk
         FROM counts c JOIN counts d ON d.agency = c.agency AND d.weeks >= c.weeks GROUP BY ALL)
SELECT r.agency, r.weeks, r.at_risk, r.gone, r.still, product(1 - s.gone / s.at_risk)
FROM risk r JOIN risk s ON s.agency = r.agency AND s.weeks <= r.weeks GROUP BY ALL"""

LISTING_HISTORY_SQL = "WITH " + EXPORTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agency, listing_id, exported_at ORDER BY longitude NULLS LAST,
           latitude NULLS LAST, "Rooms" NULLS LAST, "Bedrooms" NULLS LAST, price NULLS LAST) AS place FROM silver),
states AS (SELECT agency, listing_id, exported_at, (longitude, latitude, "Rooms", "Bedrooms", price) AS s,
                  longitude, latitude, "Rooms", "Bedrooms", price FROM ranked WHERE place = 1),
marked AS (
  SELECT *, CASE WHEN lag(exported_at) OVER w IS NULL OR lag(s) OVER w IS DISTINCT FROM s THEN 1 ELSE 0 END AS changed
  FROM states WINDOW w AS (PARTITION BY agency, listing_id ORDER BY exported_at)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY agency, listing_id ORDER BY exported_at) AS period FROM marked),
periods AS (
  SELECT agency, listing_id, min(exported_at) AS valid_from, count(*) AS exports, any_value(s) AS s,
         min(longitude) AS longitude, min(latitude) AS latitude, min("Rooms") AS rooms, min("Bedrooms") AS bedrooms, min(price) AS price
  FROM numbered GROUP BY agency, listing_id, period)
SELECT agency, listing_id, valid_from, lead(valid_from) OVER (PARTITION BY agency, listing_id ORDER BY valid_from) AS valid_to,
       exports, longitude, latitude, rooms, bedrooms, price FROM periods"""

MARKET_BY_CELL_SQL = "WITH " + EXPORTS + "," + GRID + f""",
homes AS (
  SELECT district_number, {_WEEK} AS week, agency, listing_id, min(price) FILTER (WHERE NOT isnan(price)) AS price
  FROM silver s JOIN grid g ON s.latitude > g.lat_low AND s.latitude <= g.lat_high AND s.longitude > g.lon_low AND s.longitude <= g.lon_high
  GROUP BY ALL),
cells AS (SELECT district_number, week, count(*) AS on_sale, median(price) AS median_price FROM homes GROUP BY ALL),
weeks AS (SELECT DISTINCT {_WEEK} AS week FROM silver),
every AS (SELECT DISTINCT district_number, w.week FROM cells c JOIN weeks w ON w.week = c.week OR w.week = c.week + 7)
SELECT e.district_number, e.week, coalesce(n.on_sale, 0), n.median_price, coalesce(b.on_sale, 0), b.median_price
FROM every e LEFT JOIN cells n ON n.district_number = e.district_number AND n.week = e.week
LEFT JOIN cells b ON b.district_number = e.district_number AND b.week = e.week - 7"""

PRICE_HOT_SPOTS_SQL = "WITH cells AS (" + CELL_STATS_SQL + """),
whole AS (SELECT count(*) AS n, avg(mean_price) AS m, stddev_pop(mean_price) AS s, min(mean_price) < max(mean_price) AS differ FROM cells),
near AS (
  SELECT c.district_number, c.district_plt_lat, c.district_plt_lon, c.mean_price, count(*) AS k, sum(d.mean_price) AS t
  FROM cells c JOIN cells d ON abs((c.district_number - 1) // 29 - (d.district_number - 1) // 29) <= 1
                           AND abs((c.district_number - 1) % 29 - (d.district_number - 1) % 29) <= 1
  GROUP BY ALL)
SELECT district_number, district_plt_lat, district_plt_lon, mean_price, k,
       CASE WHEN differ AND k < n THEN (t - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END
FROM near, whole"""
