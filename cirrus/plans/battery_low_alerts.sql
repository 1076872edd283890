WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
daily AS (
    SELECT station_id, timestamp_utc::DATE AS day, min(batt_v) AS vmin
    FROM obs WHERE isfinite(batt_v) AND batt_v > 0 GROUP BY 1, 2),
low AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS grp
    FROM daily WHERE vmin < 11.8e0)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, min(vmin) AS lowest_v
FROM low GROUP BY station_id, grp HAVING count(*) >= 2
