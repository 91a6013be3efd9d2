WITH
-- @include _summary
done AS (SELECT 1)
SELECT * FROM summary
