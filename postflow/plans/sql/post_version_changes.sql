-- Posts landed with two or more distinct counter triples.
WITH v AS (
    SELECT tweet_id, like_count, reply_count, quote_count, count(*) AS n
    FROM landing_posts WHERE tweet_id IS NOT NULL
    GROUP BY tweet_id, like_count, reply_count, quote_count
)
SELECT tweet_id, count(*)::BIGINT AS versions, min(like_count) AS min_likes, max(like_count) AS max_likes,
       (max(like_count) - min(like_count))::INTEGER AS like_gain, sum(n)::BIGINT AS rows
FROM v GROUP BY tweet_id HAVING count(*) >= 2
