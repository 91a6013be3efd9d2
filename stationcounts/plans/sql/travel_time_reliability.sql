WITH
-- @include _eligible_full
paces AS (
  SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 180 AND 359 THEN 'EA'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 360 AND 539 THEN 'AM'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 540 AND 929 THEN 'MD'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 930 AND 1139 THEN 'PM'
              ELSE 'EV' END AS time_period,
         60 / avg_speed AS pace
  FROM eligible_full2 WHERE avg_speed > 0 AND NOT isnan(avg_speed)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, district, freeway, direction_of_travel, lane_type, station_length, time_period ORDER BY pace) AS r,
         COUNT(*) OVER (PARTITION BY station, district, freeway, direction_of_travel, lane_type, station_length, time_period) AS n
  FROM paces
)
SELECT station, district, freeway, direction_of_travel, lane_type, station_length, time_period, MAX(n) AS readings,
       MAX(pace) FILTER (WHERE r = (50 * n + 99) // 100) AS median_pace,
       MAX(pace) FILTER (WHERE r = (80 * n + 99) // 100) AS p80_pace,
       MAX(pace) FILTER (WHERE r = (80 * n + 99) // 100)
         / MAX(pace) FILTER (WHERE r = (50 * n + 99) // 100) AS reliability
FROM ranked GROUP BY station, district, freeway, direction_of_travel, lane_type, station_length, time_period
