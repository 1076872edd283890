WITH posts AS (SELECT * FROM logger_posts QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
polls AS (SELECT * FROM poll_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
pa AS (SELECT station_id, count(*) AS n_posts, min(received_at) AS f, max(received_at) AS l FROM posts WHERE station_id IS NOT NULL GROUP BY 1),
qa AS (SELECT station_id, count(*) AS n_polls, min(polled_at) AS f, max(polled_at) AS l FROM polls WHERE station_id IS NOT NULL GROUP BY 1),
ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM pa UNION SELECT station_id FROM qa)
SELECT i.station_id, i.station_id IN (SELECT station_id FROM stations) AS known,
       coalesce(pa.n_posts, 0) AS n_posts, coalesce(qa.n_polls, 0) AS n_polls,
       least(pa.f, qa.f) AS first_seen, greatest(pa.l, qa.l) AS last_seen
FROM ids i LEFT JOIN pa ON i.station_id = pa.station_id LEFT JOIN qa ON i.station_id = qa.station_id
