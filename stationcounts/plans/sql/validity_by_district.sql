WITH
-- @include _ingested
done AS (SELECT 1)
SELECT district, CAST("timestamp" AS DATE) AS calendar_date, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_missing,
       COUNT(*) FILTER (WHERE station IS NULL) AS station_missing,
       COUNT(*) FILTER (WHERE samples IS NULL OR samples <= 0) AS samples_not_positive,
       COUNT(*) FILTER (WHERE total_flow IS NULL) AS flow_missing,
       COUNT(*) FILTER (WHERE "timestamp" IS NULL OR station IS NULL OR samples IS NULL
                        OR samples <= 0 OR total_flow IS NULL) AS invalid_rows,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL OR station IS NULL OR samples IS NULL
                        OR samples <= 0 OR total_flow IS NULL) AS DOUBLE) / COUNT(*) AS invalid_share
FROM ingested GROUP BY 1, 2
