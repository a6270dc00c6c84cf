-- Per post: counters, their total and the author's state in the post's hour.
WITH ranked AS (
    SELECT tweet_id, author_id, text, timezone('UTC', created_at) AS created_at, like_count, reply_count,
           quote_count
    FROM landing_posts
    WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id
        ORDER BY like_count DESC NULLS LAST, reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
                 text DESC NULLS LAST, author_id DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), posts AS (
    SELECT *, year(created_at)::INTEGER AS year, month(created_at)::INTEGER AS month,
           day(created_at)::INTEGER AS day, hour(created_at)::INTEGER AS hour
    FROM ranked
), states AS (
    SELECT author_id, year, month, day, hour, author_username, verified, author_followers_count
    FROM landing_posts
    WHERE author_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY author_id, year, month, day, hour
        ORDER BY created_at DESC NULLS LAST, tweet_id DESC NULLS LAST, like_count DESC NULLS LAST,
                 reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
                 author_followers_count DESC NULLS LAST, author_tweet_count DESC NULLS LAST,
                 author_username DESC NULLS LAST, verified DESC NULLS LAST,
                 author_following_count DESC NULLS LAST) = 1
)
SELECT p.tweet_id, p.author_id, p.year, p.month, p.day, p.hour, p.like_count, p.reply_count, p.quote_count,
       (coalesce(p.like_count, 0) + coalesce(p.reply_count, 0) + coalesce(p.quote_count, 0))::BIGINT AS engagement,
       s.author_username, s.verified, s.author_followers_count
FROM posts p LEFT JOIN states s
  ON p.author_id = s.author_id AND p.year = s.year AND p.month = s.month AND p.day = s.day AND p.hour = s.hour
