-- One validation summary row over the landing table.
WITH t AS (
    SELECT *, (tweet_id IS NULL AND text IS NULL AND created_at IS NULL AND like_count IS NULL
               AND reply_count IS NULL AND quote_count IS NULL AND author_id IS NULL AND author_username IS NULL
               AND verified IS NULL AND author_followers_count IS NULL AND author_following_count IS NULL
               AND author_tweet_count IS NULL AND year IS NULL AND month IS NULL AND day IS NULL
               AND hour IS NULL) AS all_null
    FROM landing_posts
), d AS (SELECT DISTINCT * FROM landing_posts)
SELECT (SELECT count(*) FROM t)::BIGINT AS rows,
       (SELECT count(*) FROM t WHERE all_null)::BIGINT AS all_null_rows,
       (SELECT count(*) FROM t WHERE NOT all_null AND created_at IS NULL)::BIGINT AS null_time_rows,
       (SELECT count(*) FROM t WHERE NOT all_null AND tweet_id IS NULL)::BIGINT AS null_id_rows,
       ((SELECT count(*) FROM t) - (SELECT count(*) FROM d))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT tweet_id FROM d WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2))::BIGINT
           AS versioned_ids,
       (SELECT count(*) FROM t WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL)::BIGINT AS unhoured_rows
