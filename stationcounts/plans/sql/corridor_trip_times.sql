WITH RECURSIVE
-- @include _corridors
trips AS (
  SELECT freeway, direction_of_travel, i, slot AS departure, CAST(0 AS BIGINT) AS trip_seconds
  FROM legs JOIN speeds USING (station) WHERE i = 1 AND next_station IS NOT NULL
  UNION ALL
  SELECT t.freeway, t.direction_of_travel, t.i + 1, t.departure,
         t.trip_seconds + CAST(round(l.miles * 3600 / s.speed) AS BIGINT)
  FROM trips t
  JOIN legs l ON l.freeway = t.freeway AND l.direction_of_travel = t.direction_of_travel
    AND l.i = t.i AND l.next_station IS NOT NULL
  LEFT JOIN speeds s ON s.station = l.station
    AND s.slot = time_bucket(INTERVAL 5 MINUTE, t.departure + to_seconds(t.trip_seconds))
),
ends AS (
  SELECT freeway, direction_of_travel, arg_min(station, i) AS from_station,
         arg_max(station, i) AS to_station, MAX(i) AS last, MAX(place) - MIN(place) AS miles
  FROM legs GROUP BY ALL
)
SELECT freeway, direction_of_travel, departure, from_station, to_station, miles, trip_seconds
FROM trips JOIN ends USING (freeway, direction_of_travel) WHERE i = last
