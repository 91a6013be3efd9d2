-- @include _ingested
valid AS (
  SELECT "timestamp", station, district, freeway, direction_of_travel, lane_type,
         station_length, samples, percent_observed, total_flow
  FROM ingested
  WHERE "timestamp" IS NOT NULL AND station IS NOT NULL AND samples > 0
    AND total_flow IS NOT NULL
),
