SELECT CAST(landed_at AS DATE) AS landing_date,
       CASE WHEN source_file LIKE '%\_r1.parquet' ESCAPE '\' THEN 'second' ELSE 'first' END AS delivery,
       COUNT(DISTINCT source_file) AS files, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE regexp_matches(source_file, '^station_5min/2025/(09|10)/[^/]*$')) AS ingested_rows,
       CAST(MAX(CAST(landed_at AS DATE) - CAST("timestamp" AS DATE)) AS INTEGER) AS max_reading_age_days
FROM detector_readings GROUP BY 1, 2
