WITH
-- @include _station_days
done AS (SELECT 1)
SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
       service_date - CAST(isodow(service_date) - 1 AS INTEGER) AS week_start,
       COUNT(*) AS days, SUM(count_day) AS total_count, SUM(count_day) / COUNT(*) AS mean_count_day,
       MIN(count_day) AS min_count_day, MAX(count_day) AS max_count_day
FROM station_days GROUP BY ALL
