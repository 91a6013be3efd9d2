WITH files AS (
  SELECT source_file, regexp_extract(source_file, '[^/]*$', 0) AS name, COUNT(*) AS n,
         MAX(landed_at) AS landed
  FROM detector_readings GROUP BY source_file
),
pairs AS (
  SELECT s.source_file, f.source_file AS first_file, COALESCE(f.n, 0) AS first_rows,
         s.n AS second_rows, s.landed AS sl, f.landed AS fl
  FROM files s LEFT JOIN files f
    ON f.name = replace(s.name, '_r1.parquet', '.parquet') AND f.source_file NOT LIKE '%\_r1.parquet' ESCAPE '\'
  WHERE s.source_file LIKE '%\_r1.parquet' ESCAPE '\'
),
content AS (
  SELECT p.source_file AS pair, 2 AS side, r.* EXCLUDE (source_file, landed_at)
  FROM pairs p JOIN detector_readings r ON r.source_file = p.source_file
  UNION ALL
  SELECT p.source_file AS pair, 1 AS side, r.* EXCLUDE (source_file, landed_at)
  FROM pairs p JOIN detector_readings r ON r.source_file = p.first_file
),
diff AS (
  SELECT pair, COUNT(*) FILTER (WHERE c1 <> c2) AS differing FROM (
    SELECT pair, COUNT(*) FILTER (WHERE side = 1) AS c1, COUNT(*) FILTER (WHERE side = 2) AS c2
    FROM content GROUP BY pair, "timestamp", station, district, freeway, direction_of_travel,
      lane_type, station_length, samples, percent_observed, total_flow, avg_occupancy, avg_speed,
      lane_flows, lane_occupancy
  ) g GROUP BY pair
)
SELECT p.source_file, p.first_file, p.first_rows, p.second_rows,
       p.first_file IS NOT NULL AND COALESCE(d.differing, 0) = 0 AS same_readings,
       (epoch_us(p.sl) - epoch_us(p.fl)) / 3600000000.0 AS lag_hours
FROM pairs p LEFT JOIN diff d ON d.pair = p.source_file
