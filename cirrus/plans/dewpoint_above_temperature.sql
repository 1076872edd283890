WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT station_id, timestamp_utc::DATE AS day, count(*) AS n_checked,
       count(*) FILTER (WHERE dewpoint_temp > temperature + 0.5e0) AS n_above,
       max(dewpoint_temp - temperature) FILTER (WHERE dewpoint_temp > temperature + 0.5e0) AS max_excess
FROM obs WHERE isfinite(temperature) AND isfinite(dewpoint_temp)
GROUP BY 1, 2
