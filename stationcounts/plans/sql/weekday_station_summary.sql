WITH
-- @include _station_days
done AS (SELECT 1)
SELECT CAST("year" AS INTEGER) AS "year", 'September-October 2025' AS analysis_period,
       station, district, freeway, direction_of_travel, lane_type, station_length,
-- @include _avg_cols
       , day_of_week
FROM station_days
GROUP BY "year", day_of_week, station, district, freeway, direction_of_travel, lane_type, station_length
