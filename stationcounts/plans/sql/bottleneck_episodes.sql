WITH
-- @include _corridors
jammed AS (
  SELECT freeway, direction_of_travel, a.station AS from_station, next_station AS to_station,
         a.slot, a.speed
  FROM legs JOIN speeds a USING (station)
  JOIN speeds b ON b.station = next_station AND b.slot = a.slot
  WHERE a.speed < 40 AND b.speed >= a.speed + 20
),
runs AS (
  SELECT *, slot - INTERVAL 5 MINUTE * row_number() OVER (
    PARTITION BY freeway, direction_of_travel, from_station ORDER BY slot) AS run
  FROM jammed
)
SELECT freeway, direction_of_travel, from_station, to_station, MIN(slot) AS started_at,
       MAX(slot) + INTERVAL 5 MINUTE AS ended_at, COUNT(*) AS slots, MIN(speed) AS lowest_speed
FROM runs GROUP BY freeway, direction_of_travel, from_station, to_station, run
HAVING COUNT(*) >= 5
