WITH
-- @include _station_days
done AS (SELECT 1)
SELECT CAST("year" AS INTEGER) AS "year",
       monthname(make_date(CAST("year" AS BIGINT), CAST(month_number AS BIGINT), 1)) || ' ' || CAST("year" AS VARCHAR) AS analysis_period,
       station, district, freeway, direction_of_travel, lane_type, station_length,
-- @include _avg_cols
       , CAST(month_number AS INTEGER) AS month_number
FROM station_days
GROUP BY "year", month_number, station, district, freeway, direction_of_travel, lane_type, station_length
