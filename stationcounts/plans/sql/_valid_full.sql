-- @include _ingested
valid_full AS (
  SELECT * FROM ingested
  WHERE "timestamp" IS NOT NULL AND station IS NOT NULL AND samples > 0 AND total_flow IS NOT NULL
),
