WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
daily AS (
    SELECT station_id, timestamp_utc::DATE AS day,
           avg(tiltns) FILTER (WHERE isfinite(tiltns)) AS tiltns_mean,
           avg(tiltwe) FILTER (WHERE isfinite(tiltwe)) AS tiltwe_mean
    FROM obs GROUP BY 1, 2),
ok AS (SELECT * FROM daily WHERE tiltns_mean IS NOT NULL AND tiltwe_mean IS NOT NULL)
SELECT a.station_id, a.day, a.tiltns_mean, a.tiltwe_mean,
       sqrt((a.tiltns_mean - b.tiltns_mean) ^ 2 + (a.tiltwe_mean - b.tiltwe_mean) ^ 2) AS shift
FROM ok a JOIN ok b ON a.station_id = b.station_id AND b.day = a.day - 1
WHERE sqrt((a.tiltns_mean - b.tiltns_mean) ^ 2 + (a.tiltwe_mean - b.tiltwe_mean) ^ 2) > 0.5e0
