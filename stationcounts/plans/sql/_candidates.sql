-- @include _eligible
candidates AS (
  SELECT service_date,
         CAST(year(service_date) AS INTEGER) AS "year",
         monthname(service_date) AS "month",
         CAST(month(service_date) AS INTEGER) AS month_number,
         dayname(service_date) AS day_of_week,
         station, district, freeway, direction_of_travel, lane_type, station_length,
         SUM(total_flow) AS count_day,
         CAST(SUM(CASE WHEN time_period = 'EA' THEN total_flow ELSE 0 END) AS DOUBLE) AS count_ea,
         CAST(SUM(CASE WHEN time_period = 'AM' THEN total_flow ELSE 0 END) AS DOUBLE) AS count_am,
         CAST(SUM(CASE WHEN time_period = 'MD' THEN total_flow ELSE 0 END) AS DOUBLE) AS count_md,
         CAST(SUM(CASE WHEN time_period = 'PM' THEN total_flow ELSE 0 END) AS DOUBLE) AS count_pm,
         CAST(SUM(CASE WHEN time_period = 'EV' THEN total_flow ELSE 0 END) AS DOUBLE) AS count_ev,
         CAST(SUM(samples) AS BIGINT) AS samples_day,
         CAST(SUM(CASE WHEN time_period = 'EA' THEN samples ELSE 0 END) AS DOUBLE) AS samples_ea,
         CAST(SUM(CASE WHEN time_period = 'AM' THEN samples ELSE 0 END) AS DOUBLE) AS samples_am,
         CAST(SUM(CASE WHEN time_period = 'MD' THEN samples ELSE 0 END) AS DOUBLE) AS samples_md,
         CAST(SUM(CASE WHEN time_period = 'PM' THEN samples ELSE 0 END) AS DOUBLE) AS samples_pm,
         CAST(SUM(CASE WHEN time_period = 'EV' THEN samples ELSE 0 END) AS DOUBLE) AS samples_ev,
         COUNT(DISTINCT "timestamp") AS periods_day,
         COUNT(DISTINCT CASE WHEN time_period = 'EA' THEN "timestamp" END) AS periods_ea,
         COUNT(DISTINCT CASE WHEN time_period = 'AM' THEN "timestamp" END) AS periods_am,
         COUNT(DISTINCT CASE WHEN time_period = 'MD' THEN "timestamp" END) AS periods_md,
         COUNT(DISTINCT CASE WHEN time_period = 'PM' THEN "timestamp" END) AS periods_pm,
         COUNT(DISTINCT CASE WHEN time_period = 'EV' THEN "timestamp" END) AS periods_ev,
         AVG(percent_observed) AS average_percent_observed,
         MIN(percent_observed) AS minimum_percent_observed,
         MIN("timestamp") AS first_timestamp,
         MAX("timestamp") AS last_timestamp
  FROM eligible
  GROUP BY service_date, station, district, freeway, direction_of_travel, lane_type,
           station_length
),
