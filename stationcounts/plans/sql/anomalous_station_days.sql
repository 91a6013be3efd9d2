WITH
-- @include _station_days
m AS (
  SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
         COUNT(*) AS n, quantile_cont(count_day, 0.5) AS med
  FROM station_days GROUP BY ALL
),
d AS (
  SELECT s.*, m.n, m.med, abs(s.count_day - m.med) AS dev
  FROM station_days s JOIN m ON s.station = m.station
   AND s.district IS NOT DISTINCT FROM m.district AND s.freeway IS NOT DISTINCT FROM m.freeway
   AND s.direction_of_travel IS NOT DISTINCT FROM m.direction_of_travel
   AND s.lane_type IS NOT DISTINCT FROM m.lane_type
   AND s.station_length IS NOT DISTINCT FROM m.station_length
),
mad AS (
  SELECT station, district, freeway, direction_of_travel, lane_type, station_length,
         quantile_cont(dev, 0.5) AS mad
  FROM d GROUP BY ALL
),
scored AS (
  SELECT d.service_date, d.station, d.district, d.freeway, d.direction_of_travel, d.lane_type,
         d.station_length, d.count_day, d.med AS median_count_day, d.n,
         CASE WHEN mad.mad <> 0 THEN (d.count_day - d.med) / (1.4826 * mad.mad) END AS score
  FROM d JOIN mad ON d.station = mad.station
   AND d.district IS NOT DISTINCT FROM mad.district AND d.freeway IS NOT DISTINCT FROM mad.freeway
   AND d.direction_of_travel IS NOT DISTINCT FROM mad.direction_of_travel
   AND d.lane_type IS NOT DISTINCT FROM mad.lane_type
   AND d.station_length IS NOT DISTINCT FROM mad.station_length
)
SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
       count_day, median_count_day, score
FROM scored WHERE n >= 5 AND abs(score) > 3.5
