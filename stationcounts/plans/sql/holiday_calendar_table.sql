SELECT CAST(holiday_date AS DATE) AS holiday_date, holiday_name, holiday_type
FROM holiday_calendar
