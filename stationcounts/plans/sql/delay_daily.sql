WITH
-- @include _station_days
-- @include _eligible_full
agg AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         COALESCE(SUM(total_flow * station_length * (1.0 / avg_speed - 1.0 / 60.0))
           FILTER (WHERE avg_speed > 0 AND avg_speed < 60 AND total_flow > 0), 0) AS vehicle_hours_delay,
         COUNT(*) FILTER (WHERE avg_speed > 0 AND avg_speed < 60 AND total_flow > 0) AS slow_readings,
         COUNT(avg_speed) AS speed_readings
  FROM eligible_full2 WHERE station_length IS NOT NULL GROUP BY ALL
)
SELECT * FROM agg a
WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = a.service_date
    AND d.station = a.station AND d.district IS NOT DISTINCT FROM a.district
    AND d.freeway IS NOT DISTINCT FROM a.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM a.lane_type
    AND d.station_length IS NOT DISTINCT FROM a.station_length)
