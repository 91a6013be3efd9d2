WITH
-- @include _valid_full
done AS (SELECT 1)
SELECT station, "timestamp", COUNT(*) AS copies, COUNT(DISTINCT total_flow) AS distinct_flows,
       COUNT(DISTINCT source_file) AS files, MIN(landed_at) AS first_landed_at,
       MAX(landed_at) AS last_landed_at
FROM valid_full GROUP BY station, "timestamp" HAVING COUNT(*) >= 2
