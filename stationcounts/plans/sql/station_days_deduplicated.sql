WITH
-- @include _timed
-- @provide _eligible
eligible AS (
  SELECT DISTINCT * FROM timed
  WHERE year(service_date) = 2025 AND month(service_date) IN (9, 10)
    AND isodow(service_date) < 6
    AND service_date NOT IN (SELECT d FROM holiday_dates)
),
-- @include _station_days
done AS (SELECT 1)
SELECT * FROM station_days
