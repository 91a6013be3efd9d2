WITH
-- @include _station_days
-- @include _eligible_full
lane_idx AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         lane_flows, unnest(range(1, len(lane_flows) + 1)) AS lane
  FROM eligible_full2 WHERE lane_flows IS NOT NULL
),
lanes AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         lane, lane_flows[lane] AS v
  FROM lane_idx
),
agg AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         CAST(lane AS INTEGER) AS lane, SUM(v) AS lane_flow, COUNT(*) AS readings
  FROM lanes GROUP BY ALL
)
SELECT * FROM agg a
WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = a.service_date
    AND d.station = a.station AND d.district IS NOT DISTINCT FROM a.district
    AND d.freeway IS NOT DISTINCT FROM a.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM a.lane_type
    AND d.station_length IS NOT DISTINCT FROM a.station_length)
