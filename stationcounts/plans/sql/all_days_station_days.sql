WITH
-- @include _timed
-- @provide _eligible
eligible AS (
  SELECT * FROM timed
  WHERE year(service_date) = 2025 AND month(service_date) IN (9, 10)
),
-- @include _station_days
done AS (SELECT 1)
SELECT * FROM station_days
