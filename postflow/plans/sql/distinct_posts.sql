-- Distinct post snapshots per hour in landing.
SELECT DISTINCT tweet_id, author_id, text, timezone('UTC', created_at) AS created_at, like_count, reply_count,
       quote_count, year, month, day, hour
FROM landing_posts
