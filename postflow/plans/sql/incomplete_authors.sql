-- Authors with stored rows lacking username or follower figures.
WITH s AS (
    SELECT author_id,
           count(*) FILTER (WHERE author_username IS NULL OR author_followers_count IS NULL
                                  OR author_following_count IS NULL) AS incomplete_rows,
           count(*) FILTER (WHERE NOT (author_username IS NULL OR author_followers_count IS NULL
                                       OR author_following_count IS NULL)) AS complete_rows
    FROM author_dimension WHERE author_id IS NOT NULL GROUP BY author_id
), r AS (
    SELECT author_id, author_username AS repair_username FROM landing_posts
    WHERE author_id IS NOT NULL AND author_username IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, tweet_id DESC NULLS LAST,
                                                              author_username DESC) = 1
)
SELECT s.author_id, s.incomplete_rows::BIGINT AS incomplete_rows, s.complete_rows::BIGINT AS complete_rows,
       r.repair_username
FROM s LEFT JOIN r ON s.author_id = r.author_id WHERE s.incomplete_rows > 0
