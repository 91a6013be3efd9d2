WITH
-- @include _eligible
done AS (SELECT 1)
SELECT station, service_date,
       COUNT(DISTINCT (district, freeway, direction_of_travel, lane_type, station_length)) AS versions,
       COUNT(*) AS readings, list_sort(list_distinct(list(station_length))) AS lengths
FROM eligible GROUP BY station, service_date
HAVING COUNT(DISTINCT (district, freeway, direction_of_travel, lane_type, station_length)) > 1
