WITH
-- @include _summary
plain AS (
  SELECT "year", station, district, freeway, direction_of_travel, lane_type, station_length,
         AVG(count_day) FILTER (WHERE periods_day = 288 AND count_day IS NOT NULL AND samples_day > 0) AS unweighted
  FROM station_days
  GROUP BY ALL
)
SELECT s."year", s.station, s.district, s.freeway, s.direction_of_travel, s.lane_type,
       s.station_length, s.count_day AS weighted, p.unweighted,
       s.count_day - p.unweighted AS difference
FROM summary s JOIN plain p
  ON s."year" = p."year" AND s.station = p.station
 AND s.district IS NOT DISTINCT FROM p.district AND s.freeway IS NOT DISTINCT FROM p.freeway
 AND s.direction_of_travel IS NOT DISTINCT FROM p.direction_of_travel
 AND s.lane_type IS NOT DISTINCT FROM p.lane_type
 AND s.station_length IS NOT DISTINCT FROM p.station_length
WHERE s.count_day IS NOT NULL
