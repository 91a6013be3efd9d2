WITH
-- @include _summary
cur AS (SELECT DISTINCT ON (station) * FROM station_meta ORDER BY station, meta_date DESC)
SELECT s.*, c.county, c.abs_postmile, c.latitude, c.longitude, c.lanes,
       trim(regexp_replace(c.station_name, '\s+', ' ', 'g')) AS station_name
FROM summary s LEFT JOIN cur c ON c.station = s.station
