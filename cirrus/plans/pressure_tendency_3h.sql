WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
hourly AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS window_start,
           avg(atmospheric_pressure) FILTER (WHERE isfinite(atmospheric_pressure)) AS pressure_mean
    FROM obs GROUP BY 1, 2),
ok AS (SELECT * FROM hourly WHERE pressure_mean IS NOT NULL)
SELECT a.station_id, a.window_start, a.pressure_mean, a.pressure_mean - b.pressure_mean AS tendency_3h
FROM ok a JOIN ok b ON a.station_id = b.station_id AND b.window_start = a.window_start - INTERVAL 3 HOUR
