SELECT source_file,
       regexp_extract(source_file, '(\d{4}/\d{2})/[^/]*$', 1) AS folder,
       CAST(regexp_extract(source_file, '/d(\d+)_[^/]*$', 1) AS INTEGER) AS district,
       CAST(strptime(regexp_extract(source_file, '_(\d{4}_\d{2}_\d{2})_c\d+', 1), '%Y_%m_%d') AS DATE) AS file_date,
       COUNT(*) AS "rows", MAX(landed_at) AS landed_at,
       (epoch_us(MAX(landed_at)) - epoch_us(CAST(CAST(strptime(regexp_extract(source_file, '_(\d{4}_\d{2}_\d{2})_c\d+', 1), '%Y_%m_%d') AS DATE) + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours,
       source_file LIKE '%\_r1.parquet' ESCAPE '\' AS second_delivery,
       regexp_matches(source_file, '^station_5min/2025/(09|10)/[^/]*$') AS ingested
FROM detector_readings GROUP BY source_file
