WITH
-- @include _station_days
-- @include _eligible_full
slots AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length, "timestamp",
         COUNT(*) FILTER (WHERE total_flow < 0) AS negatives,
         CASE WHEN COUNT(DISTINCT total_flow) = 1 AND NOT isnan(MAX(total_flow))
                   AND MIN(total_flow) >= 0 THEN MAX(total_flow) END AS flow
  FROM eligible_full2 GROUP BY ALL
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY service_date, station, district, freeway, direction_of_travel, lane_type, station_length ORDER BY "timestamp")
          - row_number() OVER (PARTITION BY service_date, station, district, freeway, direction_of_travel, lane_type, station_length, flow ORDER BY "timestamp") AS run
  FROM slots
),
runs AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length, flow, run, COUNT(*) AS n, SUM(negatives) AS negatives
  FROM marked GROUP BY ALL
),
days AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         COALESCE(MAX(n) FILTER (WHERE flow > 0), 0) AS longest_flat_run,
         COALESCE(MAX(n) FILTER (WHERE flow = 0), 0) AS longest_zero_run,
         CAST(SUM(negatives) AS BIGINT) AS negative_readings
  FROM runs GROUP BY ALL
)
SELECT a.* FROM days a
WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = a.service_date
    AND d.station = a.station AND d.district IS NOT DISTINCT FROM a.district
    AND d.freeway IS NOT DISTINCT FROM a.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM a.lane_type
    AND d.station_length IS NOT DISTINCT FROM a.station_length)
