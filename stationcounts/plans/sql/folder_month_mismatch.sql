SELECT folder, reading_month, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE strftime(sd, '%Y/%m') = folder) AS service_rows,
       reading_month <> replace(folder, '/', '-') AS mismatched
FROM (
  SELECT regexp_extract(source_file, '(\d{4}/\d{2})/[^/]*$', 1) AS folder,
         strftime(CAST("timestamp" AS DATE), '%Y-%m') AS reading_month,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") < 180
              THEN CAST("timestamp" AS DATE) - 1 ELSE CAST("timestamp" AS DATE) END AS sd
  FROM detector_readings WHERE "timestamp" IS NOT NULL
) t GROUP BY folder, reading_month
