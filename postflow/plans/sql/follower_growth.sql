-- End-of-day followers per author and the change from the previous active day.
WITH r AS (
    SELECT author_id, CAST(timezone('UTC', created_at) AS DATE) AS date, created_at, tweet_id,
           author_followers_count
    FROM landing_posts
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL AND author_followers_count IS NOT NULL
), daily AS (
    SELECT author_id, date, author_followers_count AS followers
    FROM r
    QUALIFY row_number() OVER (PARTITION BY author_id, date
                               ORDER BY created_at DESC, tweet_id DESC NULLS LAST, author_followers_count DESC) = 1
)
SELECT author_id, date, followers,
       (followers - lag(followers) OVER (PARTITION BY author_id ORDER BY date))::BIGINT AS change
FROM daily
