WITH
-- @include _station_days
done AS (SELECT 1)
SELECT service_date, station, district, freeway, direction_of_travel, lane_type, station_length,
       p.period, p.flow, p.samples, p.readings, p.expected, p.start_minute
FROM station_days,
LATERAL (VALUES
  ('DAY', count_day, CAST(samples_day AS DOUBLE), periods_day, 288, 180),
  ('EA', count_ea, samples_ea, periods_ea, 36, 180),
  ('AM', count_am, samples_am, periods_am, 36, 360),
  ('MD', count_md, samples_md, periods_md, 78, 540),
  ('PM', count_pm, samples_pm, periods_pm, 42, 930),
  ('EV', count_ev, samples_ev, periods_ev, 96, 1140)
) AS p(period, flow, samples, readings, expected, start_minute)
