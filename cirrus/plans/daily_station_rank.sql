WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
daily AS (
    SELECT station_id, timestamp_utc::DATE AS day,
           max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_max
    FROM obs GROUP BY 1, 2)
SELECT day, station_id, temp_max, CAST(dense_rank() OVER (PARTITION BY day ORDER BY temp_max DESC) AS INTEGER) AS rank
FROM daily WHERE temp_max IS NOT NULL
