-- Each collected post with its page (batch), position and batch size.
SELECT page_id AS batch_id, pos::INTEGER AS position, data[pos].id AS tweet_id, len(data)::INTEGER AS batch_size,
       timezone('UTC', fetched_at) AS fetched_at
FROM search_responses, LATERAL (SELECT unnest(range(1, len(data) + 1)) AS pos)
WHERE data IS NOT NULL AND len(data) > 0
