WITH
-- @include _station_days
-- @include _eligible_full
agg AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         AVG(avg_speed) AS mean_speed, AVG(avg_occupancy) AS mean_occupancy,
         SUM(avg_speed * total_flow) FILTER (WHERE avg_speed IS NOT NULL AND total_flow > 0) AS sw,
         SUM(total_flow) FILTER (WHERE avg_speed IS NOT NULL AND total_flow > 0) AS w,
         MAX(avg_occupancy) AS peak_occupancy
  FROM eligible_full2 GROUP BY ALL
)
SELECT a.service_date, a.station, a.district, a.freeway, a.direction_of_travel, a.lane_type,
       a.station_length, a.mean_speed, a.mean_occupancy,
       CASE WHEN a.w <> 0 THEN a.sw / a.w END AS flow_weighted_speed, a.peak_occupancy
FROM agg a
WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = a.service_date
    AND d.station = a.station AND d.district IS NOT DISTINCT FROM a.district
    AND d.freeway IS NOT DISTINCT FROM a.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM a.lane_type
    AND d.station_length IS NOT DISTINCT FROM a.station_length)
