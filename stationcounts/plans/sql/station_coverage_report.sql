WITH
-- @include _station_days
rep AS (
  SELECT station, service_date FROM eligible GROUP BY station, service_date, "timestamp"
  HAVING COUNT(*) >= 2
),
off AS (
  SELECT DISTINCT station, service_date FROM eligible WHERE epoch_us("timestamp") % 300000000 <> 0
)
SELECT e.station, COUNT(*) AS readings, COUNT(DISTINCT e.service_date) AS candidate_days,
       (SELECT COUNT(DISTINCT d.service_date) FROM station_days d WHERE d.station = e.station) AS complete_days,
       (SELECT COUNT(DISTINCT r.service_date) FROM rep r WHERE r.station = e.station) AS days_with_repeats,
       (SELECT COUNT(*) FROM off o WHERE o.station = e.station) AS days_off_grid
FROM eligible e GROUP BY e.station
