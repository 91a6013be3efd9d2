WITH
-- @include _station_days
done AS (SELECT 1)
SELECT district, freeway, direction_of_travel, service_date, COUNT(*) AS stations,
       SUM(count_day * station_length) AS vehicle_miles, SUM(station_length) AS miles_covered
FROM station_days WHERE station_length IS NOT NULL
GROUP BY district, freeway, direction_of_travel, service_date
