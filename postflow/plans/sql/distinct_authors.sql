-- Distinct author snapshots per hour in landing.
SELECT DISTINCT author_id, author_username, verified, author_followers_count, author_following_count,
       year, month, day, hour
FROM landing_posts
