WITH
-- @include _station_days
v AS (
  SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
         COUNT(*) AS days, AVG(count_day) AS mean_count_day,
         stddev_samp(count_day) AS stddev_count_day,
         quantile_cont(count_day, 0.5) AS median_count_day,
         MIN(count_day) AS min_count_day, MAX(count_day) AS max_count_day
  FROM station_days GROUP BY ALL
)
SELECT *, CASE WHEN mean_count_day <> 0 THEN stddev_count_day / mean_count_day END AS cv FROM v
