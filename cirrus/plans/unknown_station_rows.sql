WITH posts AS (SELECT * FROM logger_posts QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT p.station_id, count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM posts p WHERE p.station_id IS NULL OR p.station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY p.station_id
