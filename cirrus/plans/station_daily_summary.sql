WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT station_id, timestamp_utc::DATE AS day, count(*) AS n_rows,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_min,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_max,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_mean,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS humidity_mean,
       sum(precipitation) FILTER (WHERE NOT isnan(precipitation)) AS rain_total,
       max(windspdmax) FILTER (WHERE NOT isnan(windspdmax)) AS gust_max,
       avg(atmospheric_pressure) FILTER (WHERE NOT isnan(atmospheric_pressure)) AS pressure_mean
FROM obs GROUP BY 1, 2
