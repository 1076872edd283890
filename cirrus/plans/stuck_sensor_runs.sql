WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
f AS (
    SELECT station_id, payload_id, timestamp_utc, temperature,
           lag(temperature) OVER (PARTITION BY station_id ORDER BY timestamp_utc, payload_id) AS prev
    FROM obs WHERE isfinite(temperature)),
r AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> temperature THEN 1 ELSE 0 END)
              OVER (PARTITION BY station_id ORDER BY timestamp_utc, payload_id ROWS UNBOUNDED PRECEDING) AS run
    FROM f)
SELECT station_id, arg_min(payload_id, (timestamp_utc, payload_id)) AS first_payload_id, min(timestamp_utc) AS start_ts,
       max(timestamp_utc) AS end_ts, min(temperature) AS value, count(*) AS n_readings
FROM r GROUP BY station_id, run HAVING count(*) >= 360
