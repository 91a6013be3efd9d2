WITH
-- @include _summary
cur AS (SELECT DISTINCT ON (station) * FROM station_meta ORDER BY station, meta_date DESC),
points AS (
  SELECT s.freeway, s.direction_of_travel, s.station, s.lane_type,
         CASE WHEN s.direction_of_travel IN ('N', 'E') THEN c.abs_postmile
              ELSE -c.abs_postmile END AS place,
         SUM(s.count_day * s.number_of_weekdays) / SUM(s.number_of_weekdays) AS n
  FROM summary s JOIN cur c ON c.station = s.station
  WHERE s.count_day IS NOT NULL AND c.abs_postmile IS NOT NULL AND s.freeway IS NOT NULL
    AND s.direction_of_travel IN ('N', 'E', 'S', 'W')
  GROUP BY ALL
),
pairs AS (
  SELECT freeway, direction_of_travel, station AS from_station,
         lead(station) OVER w AS to_station, n AS from_count, lead(n) OVER w AS to_count,
         place AS a, lead(place) OVER w AS b
  FROM points WHERE lane_type = 'ML'
  WINDOW w AS (PARTITION BY freeway, direction_of_travel ORDER BY place, station)
),
sums AS (
  SELECT p.*, COALESCE(SUM(r.n) FILTER (WHERE r.lane_type = 'OR'), 0) AS entering,
         COALESCE(SUM(r.n) FILTER (WHERE r.lane_type = 'FR'), 0) AS leaving
  FROM pairs p LEFT JOIN points r ON r.freeway = p.freeway
    AND r.direction_of_travel = p.direction_of_travel AND r.place >= p.a AND r.place < p.b
  WHERE p.to_count IS NOT NULL GROUP BY ALL
)
SELECT freeway, direction_of_travel, from_station, to_station, from_count, entering, leaving,
       to_count, to_count - (from_count + entering - leaving) AS imbalance
FROM sums
