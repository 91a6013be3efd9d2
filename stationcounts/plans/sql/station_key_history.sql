WITH
-- @include _valid_full
done AS (SELECT 1)
SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
       COUNT(*) AS readings, MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM valid_full GROUP BY ALL
