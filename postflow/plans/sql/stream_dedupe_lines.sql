-- The first delivery (smallest line_id) of every distinct wire value.
SELECT min(line_id) AS line_id, timezone('UTC', arg_min(received_at, line_id)) AS received_at, value
FROM post_lines GROUP BY value
