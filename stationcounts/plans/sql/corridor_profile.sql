WITH
-- @include _summary
cur AS (SELECT DISTINCT ON (station) * FROM station_meta ORDER BY station, meta_date DESC),
loc AS (
  SELECT s.*, c.abs_postmile FROM summary s LEFT JOIN cur c ON c.station = s.station
  WHERE c.abs_postmile IS NOT NULL AND s.count_day IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER w AS pos, lag(count_day) OVER w AS prev
  FROM loc WINDOW w AS (PARTITION BY freeway, direction_of_travel ORDER BY abs_postmile, station,
       station_length ASC NULLS FIRST, district ASC NULLS FIRST, lane_type ASC NULLS FIRST)
)
SELECT freeway, direction_of_travel, CAST(pos AS INTEGER) AS position, station, station_length,
       lane_type, abs_postmile, count_day, count_day - prev AS change_from_previous
FROM r
