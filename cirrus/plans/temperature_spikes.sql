WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
p AS (
    SELECT payload_id, station_id, timestamp_utc, temperature,
           lag(temperature) OVER w AS prev_temperature, lag(timestamp_utc) OVER w AS prev_ts
    FROM obs WHERE isfinite(temperature)
    WINDOW w AS (PARTITION BY station_id ORDER BY timestamp_utc, payload_id))
SELECT payload_id, station_id, timestamp_utc, prev_temperature, temperature, temperature - prev_temperature AS delta
FROM p WHERE prev_ts IS NOT NULL AND epoch_us(timestamp_utc) - epoch_us(prev_ts) <= 60000000
  AND abs(temperature - prev_temperature) > 5
