-- Every post row paired with every author row of its author and hour.
SELECT p.tweet_id, p.author_id, p.text, timezone('UTC', p.created_at) AS created_at, p.like_count,
       p.year, p.month, p.day, p.hour, a.author_username, a.verified, a.author_followers_count
FROM post_dimension p
JOIN author_dimension a
  ON p.author_id = a.author_id AND p.year = a.year AND p.month = a.month AND p.day = a.day AND p.hour = a.hour
