WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
binned AS (
    SELECT station_id,
           CAST(floor(((((wind_direction % 360e0) + 360e0) % 360e0) + 11.25e0) / 22.5e0) AS INTEGER) % 16 AS sector,
           CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1 WHEN wind_speed < 10 THEN 2 ELSE 3 END AS speed_bin
    FROM obs WHERE isfinite(wind_direction) AND isfinite(wind_speed) AND wind_speed >= 0),
counts AS (SELECT station_id, sector, speed_bin, count(*) AS n FROM binned GROUP BY 1, 2, 3)
SELECT station_id, sector, CAST(speed_bin AS INTEGER) AS speed_bin, n, n / sum(n) OVER (PARTITION BY station_id) AS share FROM counts
