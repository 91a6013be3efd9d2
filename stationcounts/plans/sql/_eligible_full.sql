-- @include _timed
eligible_full AS (
  SELECT i.*,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") < 180
              THEN CAST("timestamp" AS DATE) - 1 ELSE CAST("timestamp" AS DATE) END AS service_date
  FROM ingested i
  WHERE "timestamp" IS NOT NULL AND station IS NOT NULL AND samples > 0 AND total_flow IS NOT NULL
),
eligible_full2 AS (
  SELECT * FROM eligible_full
  WHERE year(service_date) = 2025 AND month(service_date) IN (9, 10)
    AND isodow(service_date) < 6 AND service_date NOT IN (SELECT d FROM holiday_dates)
),
