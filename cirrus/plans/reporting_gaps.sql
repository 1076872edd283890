WITH t AS (SELECT DISTINCT station_id, timestamp_utc FROM landed_obs),
p AS (SELECT station_id, timestamp_utc, lag(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS prev FROM t)
SELECT station_id, prev AS gap_start, timestamp_utc AS gap_end,
       CAST(epoch(timestamp_utc) - epoch(prev) AS BIGINT) AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(timestamp_utc) - epoch_us(prev) > 60000000
