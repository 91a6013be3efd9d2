WITH
-- @include _ingested
done AS (SELECT 1)
SELECT *, list_filter([
    CASE WHEN "timestamp" IS NULL THEN 'timestamp_missing' END,
    CASE WHEN station IS NULL THEN 'station_missing' END,
    CASE WHEN samples IS NULL OR samples <= 0 THEN 'samples_not_positive' END,
    CASE WHEN total_flow IS NULL THEN 'flow_missing' END], lambda x: x IS NOT NULL) AS reasons
FROM ingested
WHERE "timestamp" IS NULL OR station IS NULL OR samples IS NULL OR samples <= 0
   OR total_flow IS NULL
