-- Rows of files directly in the two streamed delivery folders.
ingested AS (
  SELECT * FROM detector_readings
  WHERE regexp_matches(source_file, '^station_5min/2025/(09|10)/[^/]*$')
),
