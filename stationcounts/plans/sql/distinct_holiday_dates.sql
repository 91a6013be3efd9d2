SELECT DISTINCT CAST(holiday_date AS DATE) AS holiday_date FROM holiday_calendar
