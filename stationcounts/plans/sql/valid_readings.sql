WITH
-- @include _valid
done AS (SELECT 1)
SELECT * FROM valid
