SELECT DISTINCT ON (station) * FROM station_meta ORDER BY station, meta_date DESC
