WITH
-- @include _station_days
hourly AS (
  SELECT e.service_date, e.station, e.district, e.freeway, e.direction_of_travel, e.lane_type,
         e.station_length, hour(e."timestamp") AS hr, SUM(e.total_flow) AS hour_flow,
         SUM(e.samples) AS hour_samples
  FROM eligible e
  WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = e.service_date
    AND d.station = e.station AND d.district IS NOT DISTINCT FROM e.district
    AND d.freeway IS NOT DISTINCT FROM e.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM e.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM e.lane_type
    AND d.station_length IS NOT DISTINCT FROM e.station_length)
  GROUP BY ALL
)
SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
       CAST(hr AS INTEGER) AS "hour",
       SUM(hour_flow * hour_samples) / SUM(hour_samples) AS avg_flow, COUNT(*) AS days
FROM hourly GROUP BY station, district, freeway, direction_of_travel, lane_type, station_length, hr
