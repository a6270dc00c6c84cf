-- Every author's attributes from their most recent landed row.
WITH r AS (
    SELECT * FROM landing_posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL
), latest AS (
    SELECT author_id, verified, author_followers_count, author_following_count, author_tweet_count,
           timezone('UTC', created_at) AS last_seen
    FROM r
    QUALIFY row_number() OVER (
        PARTITION BY author_id
        ORDER BY created_at DESC, tweet_id DESC NULLS LAST, like_count DESC NULLS LAST,
                 reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
                 author_followers_count DESC NULLS LAST, author_tweet_count DESC NULLS LAST,
                 author_username DESC NULLS LAST, verified DESC NULLS LAST,
                 author_following_count DESC NULLS LAST) = 1
), named AS (
    SELECT author_id, author_username
    FROM r WHERE author_username IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY author_id
        ORDER BY created_at DESC, tweet_id DESC NULLS LAST, like_count DESC NULLS LAST,
                 reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
                 author_followers_count DESC NULLS LAST, author_tweet_count DESC NULLS LAST,
                 author_username DESC NULLS LAST, verified DESC NULLS LAST) = 1
), counted AS (
    SELECT author_id, count(DISTINCT tweet_id) AS posts FROM r GROUP BY author_id
)
SELECT l.author_id, n.author_username, l.verified, l.author_followers_count, l.author_following_count,
       l.author_tweet_count, l.last_seen, c.posts::BIGINT AS posts
FROM latest l LEFT JOIN named n ON l.author_id = n.author_id JOIN counted c ON l.author_id = c.author_id
