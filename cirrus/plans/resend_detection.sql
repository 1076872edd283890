WITH posts AS (SELECT * FROM logger_posts QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
p AS (
    SELECT payload_id, station_id, received_at,
           lag(payload_id) OVER w AS original_payload_id, lag(received_at) OVER w AS prev_at
    FROM posts WHERE station_id IS NOT NULL
    WINDOW w AS (PARTITION BY station_id, body ORDER BY received_at, payload_id))
SELECT payload_id, station_id, original_payload_id, (epoch_us(received_at) - epoch_us(prev_at)) / 1e6 AS seconds_after
FROM p WHERE prev_at IS NOT NULL AND epoch_us(received_at) - epoch_us(prev_at) <= 60000000
