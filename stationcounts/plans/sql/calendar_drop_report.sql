WITH
-- @include _timed
done AS (SELECT 1)
SELECT service_date,
       CASE WHEN NOT (year(service_date) = 2025 AND month(service_date) IN (9, 10)) THEN 'outside_window'
            WHEN isodow(service_date) >= 6 THEN 'weekend'
            WHEN service_date IN (SELECT d FROM holiday_dates) THEN 'holiday'
            ELSE 'kept' END AS outcome,
       COUNT(*) AS readings
FROM timed GROUP BY service_date
