WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT payload_id, station_id, timestamp_utc,
       max(CASE WHEN isfinite(windspdmax) THEN windspdmax END) OVER w AS gust_10min,
       count(*) OVER w AS n_in_window
FROM obs
WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(timestamp_utc) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
