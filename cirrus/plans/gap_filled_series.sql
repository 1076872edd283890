WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
pts AS (
    SELECT station_id, timestamp_utc AS ts, avg(temperature) AS temperature
    FROM obs WHERE isfinite(temperature) GROUP BY 1, 2),
p AS (
    SELECT *, lag(ts) OVER w AS t1, lag(temperature) OVER w AS v1
    FROM pts WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
gaps AS (
    SELECT station_id, t1, v1, ts AS t2, temperature AS v2, epoch_us(ts) - epoch_us(t1) AS span
    FROM p WHERE t1 IS NOT NULL AND epoch_us(ts) - epoch_us(t1) > 10000000 AND epoch_us(ts) - epoch_us(t1) <= 60000000),
fills AS (
    SELECT station_id, t1, v1, v2, span, unnest(generate_series(10000000, span - 1, 10000000)) AS off FROM gaps)
SELECT station_id, ts, temperature, false AS filled FROM pts
UNION ALL
SELECT station_id, make_timestamptz(epoch_us(t1) + off) AS ts, v1 + (v2 - v1) * off / span AS temperature, true AS filled
FROM fills
