WITH
-- @include _changes
done AS (SELECT 1)
SELECT * FROM changes WHERE change IS NOT NULL
