-- @include _station_days
-- Station-days from the rows that landed before the cutoff only.
b_ingested AS (SELECT * FROM ingested WHERE landed_at < TIMESTAMP '2025-10-15 00:00:00'),
b_valid AS (
  SELECT "timestamp", station, district, freeway, direction_of_travel, lane_type,
         station_length, samples, percent_observed, total_flow
  FROM b_ingested
  WHERE "timestamp" IS NOT NULL AND station IS NOT NULL AND samples > 0 AND total_flow IS NOT NULL
),
b_timed AS (
  SELECT v.*,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") < 180
              THEN CAST("timestamp" AS DATE) - 1 ELSE CAST("timestamp" AS DATE) END AS service_date,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 180 AND 359 THEN 'EA'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 360 AND 539 THEN 'AM'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 540 AND 929 THEN 'MD'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 930 AND 1139 THEN 'PM'
              ELSE 'EV' END AS time_period
  FROM b_valid v
),
b_eligible AS (
  SELECT * FROM b_timed
  WHERE year(service_date) = 2025 AND month(service_date) IN (9, 10)
    AND isodow(service_date) < 6 AND service_date NOT IN (SELECT d FROM holiday_dates)
),
b_days AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         SUM(total_flow) AS count_day, SUM(samples) AS samples_day,
         COUNT(DISTINCT "timestamp") AS periods_day,
         COUNT(DISTINCT CASE WHEN time_period = 'EA' THEN "timestamp" END) AS periods_ea,
         COUNT(DISTINCT CASE WHEN time_period = 'AM' THEN "timestamp" END) AS periods_am,
         COUNT(DISTINCT CASE WHEN time_period = 'MD' THEN "timestamp" END) AS periods_md,
         COUNT(DISTINCT CASE WHEN time_period = 'PM' THEN "timestamp" END) AS periods_pm,
         COUNT(DISTINCT CASE WHEN time_period = 'EV' THEN "timestamp" END) AS periods_ev,
         list(total_flow ORDER BY "timestamp", total_flow, samples, percent_observed) AS sig
  FROM b_eligible GROUP BY ALL
  HAVING station IS NOT NULL AND COUNT(DISTINCT "timestamp") = 288
     AND COUNT(DISTINCT CASE WHEN time_period = 'EA' THEN "timestamp" END) = 36
     AND COUNT(DISTINCT CASE WHEN time_period = 'AM' THEN "timestamp" END) = 36
     AND COUNT(DISTINCT CASE WHEN time_period = 'MD' THEN "timestamp" END) = 78
     AND COUNT(DISTINCT CASE WHEN time_period = 'PM' THEN "timestamp" END) = 42
     AND COUNT(DISTINCT CASE WHEN time_period = 'EV' THEN "timestamp" END) = 96
),
a_days AS (
  SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
         SUM(total_flow) AS count_day, SUM(samples) AS samples_day,
         list(total_flow ORDER BY "timestamp", total_flow, samples, percent_observed) AS sig
  FROM eligible e
  WHERE EXISTS (SELECT 1 FROM station_days d WHERE d.service_date = e.service_date
    AND d.station = e.station AND d.district IS NOT DISTINCT FROM e.district
    AND d.freeway IS NOT DISTINCT FROM e.freeway
    AND d.direction_of_travel IS NOT DISTINCT FROM e.direction_of_travel
    AND d.lane_type IS NOT DISTINCT FROM e.lane_type
    AND d.station_length IS NOT DISTINCT FROM e.station_length)
  GROUP BY ALL
),
changes AS (
  SELECT COALESCE(b.service_date, a.service_date) AS service_date,
         COALESCE(b.station, a.station) AS station, COALESCE(b.district, a.district) AS district,
         COALESCE(b.freeway, a.freeway) AS freeway,
         COALESCE(b.direction_of_travel, a.direction_of_travel) AS direction_of_travel,
         COALESCE(b.lane_type, a.lane_type) AS lane_type,
         COALESCE(b.station_length, a.station_length) AS station_length,
         CASE WHEN b.station IS NULL THEN 'added' WHEN a.station IS NULL THEN 'removed'
              WHEN b.sig IS DISTINCT FROM a.sig THEN 'changed' END AS change,
         b.count_day AS count_day_before, a.count_day AS count_day_after
  FROM b_days b FULL OUTER JOIN a_days a
    ON a.service_date = b.service_date AND a.station = b.station
   AND a.district IS NOT DISTINCT FROM b.district AND a.freeway IS NOT DISTINCT FROM b.freeway
   AND a.direction_of_travel IS NOT DISTINCT FROM b.direction_of_travel
   AND a.lane_type IS NOT DISTINCT FROM b.lane_type
   AND a.station_length IS NOT DISTINCT FROM b.station_length
),
