WITH posts AS (SELECT * FROM logger_posts QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
h AS (
    SELECT payload_id, station_id, received_at,
           max(received_at) OVER (PARTITION BY station_id ORDER BY payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM posts WHERE station_id IS NOT NULL)
SELECT payload_id, station_id, received_at, (epoch_us(high) - epoch_us(received_at)) / 1e6 AS lag_seconds
FROM h WHERE high IS NOT NULL AND epoch_us(high) - epoch_us(received_at) > 300000000
