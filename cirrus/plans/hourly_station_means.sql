WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT station_id, date_trunc('hour', timestamp_utc) AS window_start, count(*) AS n_rows,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature_mean,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS humidity_mean,
       avg(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS wind_speed_mean,
       max(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS wind_speed_max,
       sum(precipitation) FILTER (WHERE NOT isnan(precipitation)) AS precipitation_sum
FROM obs GROUP BY 1, 2
