WITH
-- @include _station_days
-- @include _eligible_full
contrib AS (
  SELECT e.* FROM eligible_full2 e
  WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = e.service_date
    AND d.station = e.station AND d.district IS NOT DISTINCT FROM e.district
    AND d.freeway IS NOT DISTINCT FROM e.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM e.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM e.lane_type
    AND d.station_length IS NOT DISTINCT FROM e.station_length)
),
firsts AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         "timestamp", MIN(landed_at) AS fl
  FROM contrib GROUP BY ALL
),
done_at AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         MAX(fl) AS completed_at FROM firsts GROUP BY ALL
),
nfiles AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         COUNT(DISTINCT source_file) AS files FROM contrib GROUP BY ALL
)
SELECT d.*, n.files,
       (epoch_us(d.completed_at) - epoch_us(CAST(d.service_date + 1 AS TIMESTAMP) + INTERVAL 180 MINUTE)) / 3600000000.0 AS lag_hours
FROM done_at d JOIN nfiles n ON n.service_date = d.service_date AND n.station = d.station
 AND n.district IS NOT DISTINCT FROM d.district AND n.freeway IS NOT DISTINCT FROM d.freeway
 AND n.direction_of_travel IS NOT DISTINCT FROM d.direction_of_travel
 AND n.lane_type IS NOT DISTINCT FROM d.lane_type
 AND n.station_length IS NOT DISTINCT FROM d.station_length
