WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT payload_id, station_id,
       CASE WHEN isfinite(humidity) THEN humidity
            WHEN isfinite(temperature) AND isfinite(vp) AND vp > 0
            THEN 100e0 * vp / (6.112e0 * exp(17.67e0 * temperature / (temperature + 243.5e0))) END AS humidity,
       CASE WHEN isfinite(humidity) THEN 'reported'
            WHEN isfinite(temperature) AND isfinite(vp) AND vp > 0 THEN 'derived' END AS source
FROM obs
