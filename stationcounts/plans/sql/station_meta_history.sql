WITH s AS (SELECT DISTINCT ON (station, meta_date) * FROM station_meta ORDER BY station, meta_date),
m AS (
  SELECT *, CASE WHEN lag(meta_date) OVER w IS NULL
     OR (freeway, direction, district, county, city, state_postmile, abs_postmile, latitude, longitude, station_length, lane_type, lanes)
        IS DISTINCT FROM lag((freeway, direction, district, county, city, state_postmile, abs_postmile, latitude, longitude, station_length, lane_type, lanes)) OVER w
     THEN 1 ELSE 0 END AS nv
  FROM s WINDOW w AS (PARTITION BY station ORDER BY meta_date)
),
v AS (SELECT *, SUM(nv) OVER (PARTITION BY station ORDER BY meta_date) AS ver FROM m),
g AS (
  SELECT station, ver, MIN(meta_date) AS valid_from,
         arg_max(station_name, meta_date) AS nm,
         arg_min(freeway, meta_date) AS freeway, arg_min(direction, meta_date) AS direction,
         arg_min(district, meta_date) AS district, arg_min(county, meta_date) AS county,
         arg_min(city, meta_date) AS city, arg_min(state_postmile, meta_date) AS state_postmile,
         arg_min(abs_postmile, meta_date) AS abs_postmile, arg_min(latitude, meta_date) AS latitude,
         arg_min(longitude, meta_date) AS longitude, arg_min(station_length, meta_date) AS station_length,
         arg_min(lane_type, meta_date) AS lane_type, arg_min(lanes, meta_date) AS lanes
  FROM v GROUP BY station, ver
)
SELECT station, freeway, direction, district, county, city, state_postmile, abs_postmile,
       latitude, longitude, station_length, lane_type, lanes,
       trim(regexp_replace(nm, '\s+', ' ', 'g')) AS station_name, valid_from,
       lead(valid_from) OVER (PARTITION BY station ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station ORDER BY valid_from) IS NULL AS is_current
FROM g
