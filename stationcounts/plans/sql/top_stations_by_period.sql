WITH
-- @include _summary
long AS (
  SELECT station, district, freeway, direction_of_travel, lane_type, station_length, p.period, p.cnt
  FROM summary, LATERAL (VALUES ('day', count_day), ('ea', count_ea), ('am', count_am),
                                ('md', count_md), ('pm', count_pm), ('ev', count_ev)) AS p(period, cnt)
  WHERE p.cnt IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY cnt DESC, station ASC,
                 station_length ASC NULLS FIRST, district ASC NULLS FIRST, freeway ASC NULLS FIRST,
                 direction_of_travel ASC NULLS FIRST, lane_type ASC NULLS FIRST) AS INTEGER) AS "rank"
  FROM long
)
SELECT period, "rank", station, district, freeway, direction_of_travel, lane_type, station_length,
       cnt AS "count"
FROM ranked WHERE "rank" <= 10
