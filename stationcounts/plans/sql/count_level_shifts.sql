WITH
-- @include _station_days
splits AS (
  SELECT a.station, a.district, a.freeway, a.direction_of_travel, a.lane_type, a.station_length,
         a.service_date AS split, COUNT(*) AS days,
         MIN(b.service_date) FILTER (WHERE b.service_date > a.service_date) AS first_day_after,
         AVG(b.count_day) FILTER (WHERE b.service_date <= a.service_date) AS mean_before,
         AVG(b.count_day) FILTER (WHERE b.service_date > a.service_date) AS mean_after,
         VAR_POP(b.count_day) * COUNT(*) AS spread,
         COALESCE(VAR_POP(b.count_day) FILTER (WHERE b.service_date <= a.service_date), 0)
           * COUNT(*) FILTER (WHERE b.service_date <= a.service_date)
         + COALESCE(VAR_POP(b.count_day) FILTER (WHERE b.service_date > a.service_date), 0)
           * COUNT(*) FILTER (WHERE b.service_date > a.service_date) AS rest,
         MIN(b.count_day) = MAX(b.count_day) AS level
  FROM station_days a JOIN station_days b ON b.station = a.station
    AND b.district IS NOT DISTINCT FROM a.district AND b.freeway IS NOT DISTINCT FROM a.freeway
    AND b.direction_of_travel IS NOT DISTINCT FROM a.direction_of_travel
    AND b.lane_type IS NOT DISTINCT FROM a.lane_type
    AND b.station_length IS NOT DISTINCT FROM a.station_length
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, district, freeway, direction_of_travel, lane_type, station_length ORDER BY round(rest, 3), split) AS best
  FROM splits WHERE first_day_after IS NOT NULL
)
SELECT station, district, freeway, direction_of_travel, lane_type, station_length, days, split AS last_day_before, first_day_after, mean_before, mean_after,
       CASE WHEN NOT level THEN 1 - rest / spread END AS explained
FROM ranked WHERE best = 1
