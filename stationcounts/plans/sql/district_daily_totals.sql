WITH
-- @include _station_days
done AS (SELECT 1)
SELECT district, service_date, COUNT(*) AS stations, SUM(count_day) AS count_day,
       CAST(SUM(samples_day) AS BIGINT) AS samples_day, SUM(count_day) / COUNT(*) AS mean_count_day
FROM station_days GROUP BY district, service_date
