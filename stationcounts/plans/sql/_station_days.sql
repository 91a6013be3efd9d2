-- @include _candidates
station_days AS (
  SELECT * FROM candidates
  WHERE station IS NOT NULL AND periods_day = 288 AND periods_ea = 36 AND periods_am = 36
    AND periods_md = 78 AND periods_pm = 42 AND periods_ev = 96
),
