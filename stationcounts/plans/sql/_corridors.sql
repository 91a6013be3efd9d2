-- @include _valid_full
speeds AS (
  SELECT station, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS slot, AVG(avg_speed) AS speed
  FROM valid_full WHERE avg_speed > 0 AND NOT isnan(avg_speed) GROUP BY ALL
),
current_meta AS (
  SELECT DISTINCT ON (station) * FROM station_meta ORDER BY station, meta_date DESC
),
stops AS (
  SELECT freeway, direction AS direction_of_travel, station,
         CASE WHEN direction IN ('N', 'E') THEN abs_postmile ELSE -abs_postmile END AS place
  FROM current_meta
  WHERE lane_type = 'ML' AND abs_postmile IS NOT NULL AND direction IN ('N', 'E', 'S', 'W')
    AND freeway IS NOT NULL
),
legs AS (
  SELECT *, row_number() OVER w AS i, lead(station) OVER w AS next_station,
         lead(place) OVER w - place AS miles
  FROM stops WINDOW w AS (PARTITION BY freeway, direction_of_travel ORDER BY place, station)
),
