WITH
-- @include _summary
sh AS (
  SELECT "year", station, district, freeway, direction_of_travel, lane_type, station_length,
         CASE WHEN count_day <> 0 THEN CAST(count_ea AS DOUBLE) / count_day END AS share_ea,
         CASE WHEN count_day <> 0 THEN CAST(count_am AS DOUBLE) / count_day END AS share_am,
         CASE WHEN count_day <> 0 THEN CAST(count_md AS DOUBLE) / count_day END AS share_md,
         CASE WHEN count_day <> 0 THEN CAST(count_pm AS DOUBLE) / count_day END AS share_pm,
         CASE WHEN count_day <> 0 THEN CAST(count_ev AS DOUBLE) / count_day END AS share_ev
  FROM summary
)
SELECT *, share_ea + share_am + share_md + share_pm + share_ev AS share_sum FROM sh
