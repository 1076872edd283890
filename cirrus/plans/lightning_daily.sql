WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT station_id, timestamp_utc::DATE AS day, sum(strikes) AS total_strikes, count(*) AS n_readings,
       min(dist) FILTER (WHERE isfinite(dist)) AS nearest_km
FROM obs WHERE isfinite(strikes) AND strikes > 0
GROUP BY 1, 2
