SELECT station, "timestamp", CAST("timestamp" AS DATE) AS calendar_date,
       CAST(hour("timestamp") * 60 + minute("timestamp") AS INTEGER) AS minute_of_day,
       sd AS service_date, CAST(year(sd) AS INTEGER) AS "year",
       CAST(month(sd) AS INTEGER) AS month_number, monthname(sd) AS "month",
       dayname(sd) AS day_of_week,
       CASE WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 180 AND 359 THEN 'EA'
            WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 360 AND 539 THEN 'AM'
            WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 540 AND 929 THEN 'MD'
            WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 930 AND 1139 THEN 'PM'
            ELSE 'EV' END AS time_period
FROM (
  SELECT *, CASE WHEN hour("timestamp") * 60 + minute("timestamp") < 180
                 THEN CAST("timestamp" AS DATE) - 1 ELSE CAST("timestamp" AS DATE) END AS sd
  FROM detector_readings WHERE "timestamp" IS NOT NULL
) r
