-- Trailing 24-hour use of each hashtag at every hour it is used.
WITH ranked AS (
    SELECT tweet_id, author_id, text, timezone('UTC', created_at) AS created_at, like_count, reply_count,
           quote_count, verified
    FROM landing_posts
    WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id
        ORDER BY like_count DESC NULLS LAST, reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
                 text DESC NULLS LAST, author_id DESC NULLS LAST, created_at DESC NULLS LAST,
                 verified DESC NULLS LAST) = 1
), posts AS (
    SELECT *, year(created_at)::INTEGER AS year, month(created_at)::INTEGER AS month,
           day(created_at)::INTEGER AS day, hour(created_at)::INTEGER AS hour
    FROM ranked
)
, tags AS (
    SELECT DISTINCT year, month, day, hour, tweet_id, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '(?:^|\s)#([\p{L}\p{N}_]+)', 1)) AS hashtag
    FROM posts WHERE text IS NOT NULL
), hourly AS (
    SELECT year, month, day, hour, hashtag, count(*) AS posts FROM tags GROUP BY ALL
)
SELECT year, month, day, hour, hashtag, posts::BIGINT AS posts,
       (sum(posts) OVER (PARTITION BY hashtag ORDER BY epoch(make_timestamp(year, month, day, hour, 0, 0))
                         RANGE BETWEEN 82800 PRECEDING AND CURRENT ROW))::BIGINT AS trailing_24h
FROM hourly
