WITH
-- @include _summary
all_elig AS (
  SELECT * FROM timed WHERE year(service_date) = 2025 AND month(service_date) IN (9, 10)
    AND isodow(service_date) < 6 AND service_date IN (SELECT d FROM holiday_dates)
),
hdays AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         SUM(total_flow) AS count_day,
         COUNT(DISTINCT "timestamp") AS pd,
         COUNT(DISTINCT CASE WHEN time_period = 'EA' THEN "timestamp" END) AS pea,
         COUNT(DISTINCT CASE WHEN time_period = 'AM' THEN "timestamp" END) AS pam,
         COUNT(DISTINCT CASE WHEN time_period = 'MD' THEN "timestamp" END) AS pmd,
         COUNT(DISTINCT CASE WHEN time_period = 'PM' THEN "timestamp" END) AS ppm,
         COUNT(DISTINCT CASE WHEN time_period = 'EV' THEN "timestamp" END) AS pev
  FROM all_elig GROUP BY ALL
),
names AS (
  SELECT CAST(holiday_date AS DATE) AS d, list_sort(list(DISTINCT holiday_name)) AS holiday_names
  FROM holiday_calendar GROUP BY 1
)
SELECT h.service_date, h.station, h.district, h.freeway, h.direction_of_travel, h.lane_type,
       h.station_length, h.count_day, s.count_day AS typical,
       CASE WHEN s.count_day <> 0 THEN h.count_day / s.count_day END AS ratio, n.holiday_names
FROM hdays h
LEFT JOIN summary s ON s.station = h.station AND s.district IS NOT DISTINCT FROM h.district
  AND s.freeway IS NOT DISTINCT FROM h.freeway
  AND s.direction_of_travel IS NOT DISTINCT FROM h.direction_of_travel
  AND s.lane_type IS NOT DISTINCT FROM h.lane_type
  AND s.station_length IS NOT DISTINCT FROM h.station_length
LEFT JOIN names n ON n.d = h.service_date
WHERE h.station IS NOT NULL AND pd = 288 AND pea = 36 AND pam = 36 AND pmd = 78 AND ppm = 42 AND pev = 96
