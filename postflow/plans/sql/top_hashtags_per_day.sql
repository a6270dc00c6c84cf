-- The ten most used hashtags of each UTC day.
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
    SELECT DISTINCT CAST(created_at AS DATE) AS date, tweet_id, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '(?:^|\s)#([\p{L}\p{N}_]+)', 1)) AS hashtag
    FROM posts WHERE text IS NOT NULL
), counts AS (
    SELECT date, hashtag, count(*) AS posts FROM tags GROUP BY date, hashtag
)
SELECT date, rank::INTEGER AS rank, hashtag, posts::BIGINT AS posts FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY posts DESC, hashtag ASC) AS rank FROM counts
) WHERE rank <= 10
