-- Landing rows inside the look-back window for a run at 2026-03-20 12:00 UTC.
SELECT tweet_id, text, timezone('UTC', created_at) AS created_at, like_count, reply_count, quote_count, author_id,
       author_username, verified, author_followers_count, author_following_count, author_tweet_count,
       year, month, day, hour
FROM landing_posts
WHERE timezone('UTC', created_at) >= TIMESTAMP '2026-03-14 23:00:00'
  AND timezone('UTC', created_at) < TIMESTAMP '2026-03-19 18:00:00'
