WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT o.station_id, timezone(s.tz_name, o.timestamp_utc)::DATE AS local_day, count(*) AS n_rows,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_min,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS temp_max,
       sum(precipitation) FILTER (WHERE NOT isnan(precipitation)) AS rain_total
FROM obs o JOIN stations s ON o.station_id = s.station_id
GROUP BY 1, 2
