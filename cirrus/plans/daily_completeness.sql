WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT station_id, timestamp_utc::DATE AS day, count(*) AS n_rows,
       count(DISTINCT floor(epoch_us(timestamp_utc) / 10000000)) AS n_slots,
       count(DISTINCT floor(epoch_us(timestamp_utc) / 10000000)) / 8640e0 AS completeness
FROM obs GROUP BY 1, 2
