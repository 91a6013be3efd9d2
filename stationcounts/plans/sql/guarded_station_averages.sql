WITH
-- @include _candidates
-- @provide _station_days
station_days AS (SELECT * FROM candidates),
-- @include _summary
done AS (SELECT 1)
SELECT * FROM summary
