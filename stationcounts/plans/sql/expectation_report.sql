WITH
-- @include _candidates
flags AS (
  SELECT station IS NULL AS f1, periods_day <> 288 AS f2, periods_ea <> 36 AS f3,
         periods_am <> 36 AS f4, periods_md <> 78 AS f5, periods_pm <> 42 AS f6,
         periods_ev <> 96 AS f7
  FROM candidates
),
dropped AS (SELECT COUNT(*) FILTER (WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7) AS n FROM flags)
SELECT r.rule, r.failed_rows, d.n AS dropped_rows FROM (
  SELECT 'station_is_present' AS rule, COUNT(*) FILTER (WHERE f1) AS failed_rows FROM flags
  UNION ALL SELECT 'complete_day', COUNT(*) FILTER (WHERE f2) FROM flags
  UNION ALL SELECT 'complete_ea', COUNT(*) FILTER (WHERE f3) FROM flags
  UNION ALL SELECT 'complete_am', COUNT(*) FILTER (WHERE f4) FROM flags
  UNION ALL SELECT 'complete_md', COUNT(*) FILTER (WHERE f5) FROM flags
  UNION ALL SELECT 'complete_pm', COUNT(*) FILTER (WHERE f6) FROM flags
  UNION ALL SELECT 'complete_ev', COUNT(*) FILTER (WHERE f7) FROM flags
) r CROSS JOIN dropped d
