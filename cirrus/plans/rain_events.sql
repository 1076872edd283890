WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
wet AS (
    SELECT station_id, payload_id, timestamp_utc, precipitation,
           lag(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc, payload_id) AS prev
    FROM obs WHERE isfinite(precipitation) AND precipitation > 0),
ev AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp_utc) - epoch_us(prev) > 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY station_id ORDER BY timestamp_utc, payload_id ROWS UNBOUNDED PRECEDING) AS ev
    FROM wet)
SELECT station_id, min(timestamp_utc) AS start_ts, max(timestamp_utc) AS end_ts, count(*) AS n_wet, sum(precipitation) AS total_mm
FROM ev GROUP BY station_id, ev
