WITH
-- @include _eligible
days AS (SELECT DISTINCT station, service_date FROM eligible),
slots AS (
  SELECT station, service_date,
         CAST(service_date AS TIMESTAMP) + INTERVAL 180 MINUTE + i * INTERVAL 5 MINUTE AS slot
  FROM days, range(288) t(i)
),
seen AS (SELECT DISTINCT station, "timestamp" FROM eligible)
SELECT s.station, s.service_date, s.slot,
       CASE WHEN hour(s.slot) * 60 + minute(s.slot) BETWEEN 180 AND 359 THEN 'EA'
            WHEN hour(s.slot) * 60 + minute(s.slot) BETWEEN 360 AND 539 THEN 'AM'
            WHEN hour(s.slot) * 60 + minute(s.slot) BETWEEN 540 AND 929 THEN 'MD'
            WHEN hour(s.slot) * 60 + minute(s.slot) BETWEEN 930 AND 1139 THEN 'PM'
            ELSE 'EV' END AS time_period
FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM seen e WHERE e.station = s.station AND e."timestamp" = s.slot)
