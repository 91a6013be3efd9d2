WITH
-- @include _eligible
done AS (SELECT 1)
SELECT "timestamp", station, district, freeway, direction_of_travel, lane_type, station_length,
       samples, percent_observed, total_flow, service_date, time_period
FROM eligible
