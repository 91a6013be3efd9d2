         CAST(round(SUM(CASE WHEN periods_day = 288 AND count_day IS NOT NULL AND samples_day > 0 THEN count_day * samples_day END)
               / SUM(CASE WHEN periods_day = 288 AND count_day IS NOT NULL AND samples_day > 0 THEN samples_day END)) AS BIGINT) AS count_day,
         CAST(round(SUM(CASE WHEN periods_ea = 36 AND count_ea IS NOT NULL AND samples_ea > 0 THEN count_ea * samples_ea END)
               / SUM(CASE WHEN periods_ea = 36 AND count_ea IS NOT NULL AND samples_ea > 0 THEN samples_ea END)) AS BIGINT) AS count_ea,
         CAST(round(SUM(CASE WHEN periods_am = 36 AND count_am IS NOT NULL AND samples_am > 0 THEN count_am * samples_am END)
               / SUM(CASE WHEN periods_am = 36 AND count_am IS NOT NULL AND samples_am > 0 THEN samples_am END)) AS BIGINT) AS count_am,
         CAST(round(SUM(CASE WHEN periods_md = 78 AND count_md IS NOT NULL AND samples_md > 0 THEN count_md * samples_md END)
               / SUM(CASE WHEN periods_md = 78 AND count_md IS NOT NULL AND samples_md > 0 THEN samples_md END)) AS BIGINT) AS count_md,
         CAST(round(SUM(CASE WHEN periods_pm = 42 AND count_pm IS NOT NULL AND samples_pm > 0 THEN count_pm * samples_pm END)
               / SUM(CASE WHEN periods_pm = 42 AND count_pm IS NOT NULL AND samples_pm > 0 THEN samples_pm END)) AS BIGINT) AS count_pm,
         CAST(round(SUM(CASE WHEN periods_ev = 96 AND count_ev IS NOT NULL AND samples_ev > 0 THEN count_ev * samples_ev END)
               / SUM(CASE WHEN periods_ev = 96 AND count_ev IS NOT NULL AND samples_ev > 0 THEN samples_ev END)) AS BIGINT) AS count_ev,
         COUNT(DISTINCT service_date) AS number_of_weekdays,
         MIN(service_date) AS first_service_date,
         MAX(service_date) AS last_service_date
