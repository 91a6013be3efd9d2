WITH
-- @provide _ingested
ingested AS (SELECT * FROM detector_readings),
-- @include _station_days
done AS (SELECT 1)
SELECT * FROM station_days
