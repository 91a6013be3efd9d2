-- @include _station_days
summary AS (
  SELECT CAST("year" AS INTEGER) AS "year", 'September-October 2025' AS analysis_period,
         station, district, freeway, direction_of_travel, lane_type, station_length,
-- @include _avg_cols
  FROM station_days
  GROUP BY "year", station, district, freeway, direction_of_travel, lane_type, station_length
),
