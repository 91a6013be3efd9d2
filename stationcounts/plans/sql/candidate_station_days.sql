WITH
-- @include _candidates
done AS (SELECT 1)
SELECT * FROM candidates
