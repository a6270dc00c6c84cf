-- Per hour: posts, distinct authors, counters and verified posts.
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
SELECT year, month, day, hour, count(*)::BIGINT AS posts, count(DISTINCT author_id)::BIGINT AS authors,
       coalesce(sum(like_count), 0)::BIGINT AS likes, coalesce(sum(reply_count), 0)::BIGINT AS replies,
       coalesce(sum(quote_count), 0)::BIGINT AS quotes, (count(*) FILTER (WHERE verified))::BIGINT AS verified_posts
FROM posts GROUP BY year, month, day, hour
