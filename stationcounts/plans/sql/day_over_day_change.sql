WITH
-- @include _station_days
prev AS (
  SELECT a.service_date, a.station, a.district, a.freeway, a.direction_of_travel, a.lane_type,
         a.station_length, a.count_day,
         (SELECT MAX(b.service_date) FROM station_days b
           WHERE b.station = a.station AND b.district IS NOT DISTINCT FROM a.district
             AND b.freeway IS NOT DISTINCT FROM a.freeway
             AND b.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
             AND b.lane_type IS NOT DISTINCT FROM a.lane_type
             AND b.station_length IS NOT DISTINCT FROM a.station_length
             AND b.service_date < a.service_date) AS previous_date
  FROM station_days a
)
SELECT p.*, b.count_day AS previous_count_day, p.count_day - b.count_day AS change,
       CASE WHEN b.count_day <> 0 THEN (p.count_day - b.count_day) / b.count_day END AS change_ratio
FROM prev p LEFT JOIN station_days b
  ON b.service_date = p.previous_date AND b.station = p.station
 AND b.district IS NOT DISTINCT FROM p.district AND b.freeway IS NOT DISTINCT FROM p.freeway
 AND b.direction_of_travel IS NOT DISTINCT FROM p.direction_of_travel
 AND b.lane_type IS NOT DISTINCT FROM p.lane_type
 AND b.station_length IS NOT DISTINCT FROM p.station_length
