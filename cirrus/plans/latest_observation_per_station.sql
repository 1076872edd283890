SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp_utc DESC, payload_id DESC) AS rn
    FROM landed_obs) WHERE rn = 1
