WITH
-- @include _valid
s AS (SELECT DISTINCT ON (station, meta_date) * FROM station_meta ORDER BY station, meta_date),
m AS (
  SELECT *, CASE WHEN lag(meta_date) OVER w IS NULL
     OR (freeway, direction, district, county, city, state_postmile, abs_postmile, latitude, longitude, station_length, lane_type, lanes)
        IS DISTINCT FROM lag((freeway, direction, district, county, city, state_postmile, abs_postmile, latitude, longitude, station_length, lane_type, lanes)) OVER w
     THEN 1 ELSE 0 END AS nv
  FROM s WINDOW w AS (PARTITION BY station ORDER BY meta_date)
),
v AS (SELECT *, SUM(nv) OVER (PARTITION BY station ORDER BY meta_date) AS ver FROM m),
g AS (
  SELECT station, ver, MIN(meta_date) AS valid_from, arg_min(freeway, meta_date) AS freeway,
         arg_min(direction, meta_date) AS direction, arg_min(district, meta_date) AS district,
         arg_min(station_length, meta_date) AS station_length, arg_min(lane_type, meta_date) AS lane_type
  FROM v GROUP BY station, ver
),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY station ORDER BY valid_from) AS valid_to FROM g),
j AS (
  SELECT r.station, CAST(r."timestamp" AS DATE) AS calendar_date, h.station AS hs,
         (r.freeway, r.direction_of_travel, r.district, r.lane_type, r.station_length)
           IS DISTINCT FROM (h.freeway, h.direction, h.district, h.lane_type, h.station_length) AS differs
  FROM valid r LEFT JOIN h ON h.station = r.station AND h.valid_from <= CAST(r."timestamp" AS DATE)
   AND (h.valid_to IS NULL OR CAST(r."timestamp" AS DATE) < h.valid_to)
)
SELECT station, calendar_date,
       CASE WHEN bool_or(hs IS NULL) THEN 'no_metadata' ELSE 'attribute_differs' END AS reason,
       COUNT(*) AS readings
FROM j WHERE hs IS NULL OR differs GROUP BY station, calendar_date
