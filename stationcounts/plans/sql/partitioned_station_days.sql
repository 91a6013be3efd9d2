WITH
-- @include _station_days
done AS (SELECT 1)
SELECT * FROM station_days
