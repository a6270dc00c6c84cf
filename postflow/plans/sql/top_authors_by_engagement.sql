-- The five authors with the most engagement per day.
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
, per_author AS (
    SELECT CAST(created_at AS DATE) AS date, author_id,
           sum(coalesce(like_count, 0) + coalesce(reply_count, 0) + coalesce(quote_count, 0))::BIGINT AS engagement,
           count(*)::BIGINT AS posts
    FROM posts WHERE author_id IS NOT NULL GROUP BY 1, 2
)
SELECT date, rank::INTEGER AS rank, author_id, engagement, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY engagement DESC, author_id ASC) AS rank FROM per_author
) WHERE rank <= 5
