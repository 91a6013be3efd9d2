WITH
-- @include _summary
done AS (SELECT 1)
SELECT district, lane_type, COUNT(*) AS stations,
       CAST(SUM(count_day) AS BIGINT) AS total_day, CAST(SUM(count_ea) AS BIGINT) AS total_ea,
       CAST(SUM(count_am) AS BIGINT) AS total_am, CAST(SUM(count_md) AS BIGINT) AS total_md,
       CAST(SUM(count_pm) AS BIGINT) AS total_pm, CAST(SUM(count_ev) AS BIGINT) AS total_ev
FROM summary GROUP BY district, lane_type
