-- Wire values delivered two or more times.
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*)::BIGINT AS copies,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received
FROM post_lines GROUP BY value HAVING count(*) >= 2
