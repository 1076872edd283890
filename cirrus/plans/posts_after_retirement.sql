WITH posts AS (SELECT * FROM logger_posts QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT s.station_id, s.retired_at, count(*) AS n_messages, min(p.received_at) AS first_after, max(p.received_at) AS last_after
FROM posts p JOIN stations s ON p.station_id = s.station_id
WHERE s.retired_at IS NOT NULL AND p.received_at >= s.retired_at
GROUP BY 1, 2
