WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
ranked AS (
    SELECT timestamp_utc::DATE AS day, payload_id, station_id, temperature,
           row_number() OVER (PARTITION BY timestamp_utc::DATE ORDER BY temperature DESC, payload_id) AS rank
    FROM obs WHERE isfinite(temperature))
SELECT day, CAST(rank AS INTEGER) AS rank, payload_id, station_id, temperature FROM ranked WHERE rank <= 10
