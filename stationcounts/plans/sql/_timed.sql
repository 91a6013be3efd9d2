-- @include _valid
timed AS (
  SELECT v.*,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") < 180
              THEN CAST("timestamp" AS DATE) - 1 ELSE CAST("timestamp" AS DATE) END AS service_date,
         CASE WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 180 AND 359 THEN 'EA'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 360 AND 539 THEN 'AM'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 540 AND 929 THEN 'MD'
              WHEN hour("timestamp") * 60 + minute("timestamp") BETWEEN 930 AND 1139 THEN 'PM'
              ELSE 'EV' END AS time_period
  FROM valid v
),
holiday_dates AS (
  SELECT DISTINCT CAST(holiday_date AS DATE) AS d FROM holiday_calendar
),
