-- The literal hourly fact, built from explicit post-author-mention pairs.
WITH lex AS (
    SELECT DISTINCT lower(name) AS name FROM country_lexicon WHERE name IS NOT NULL
), grp AS (
    SELECT DISTINCT year, month, day, hour, tweet_id, text FROM post_dimension WHERE text IS NOT NULL
), tok AS (
    SELECT DISTINCT g.year, g.month, g.day, g.hour, g.tweet_id, g.text, t.tok AS country
    FROM grp g, LATERAL (SELECT unnest(string_split(lower(replace(g.text, chr(304), 'i' || chr(775))), ' ')) AS tok) t
    WHERE t.tok IN (SELECT name FROM lex)
), mention_groups AS (
    SELECT year, month, day, hour, tweet_id, text, count(*) AS num_countries
    FROM tok GROUP BY year, month, day, hour, tweet_id, text
), mentions AS (
    SELECT t.year, t.month, t.day, t.hour, t.tweet_id, t.country, g.num_countries
    FROM tok t JOIN mention_groups g
      ON t.year IS NOT DISTINCT FROM g.year AND t.month IS NOT DISTINCT FROM g.month
     AND t.day IS NOT DISTINCT FROM g.day AND t.hour IS NOT DISTINCT FROM g.hour
     AND t.tweet_id IS NOT DISTINCT FROM g.tweet_id AND t.text = g.text
), pairs AS (
    SELECT p.year, p.month, p.day, p.hour, p.tweet_id, p.author_id, p.text, p.created_at,
           a.verified, m.num_countries
    FROM post_dimension p
    JOIN author_dimension a
      ON p.author_id = a.author_id AND p.year = a.year AND p.month = a.month
     AND p.day = a.day AND p.hour = a.hour
    LEFT JOIN mentions m ON p.tweet_id = m.tweet_id
), metrics AS (
    SELECT year, month, day, hour,
           count(DISTINCT tweet_id) AS num_tweets,
           count(*) FILTER (WHERE verified) AS num_verified,
           coalesce(sum(length(text)), 0) AS total_text_length,
           (list(tweet_id ORDER BY created_at DESC NULLS LAST, tweet_id DESC) FILTER (WHERE tweet_id IS NOT NULL))[1]
               AS most_recent_tweet_id,
           count(DISTINCT author_id) AS num_authors,
           coalesce(sum(len(regexp_extract_all(text, '\s+#'))), 0) AS num_hashtags,
           coalesce(sum(coalesce(num_countries, 0)), 0) AS num_mentioned_country
    FROM pairs GROUP BY year, month, day, hour
), counts AS (
    SELECT year, month, day, hour, country, count(*) AS n FROM mentions GROUP BY year, month, day, hour, country
), top AS (
    SELECT year, month, day, hour, country FROM counts
    QUALIFY rank() OVER (PARTITION BY year, month, day, hour ORDER BY n DESC) = 1
)
SELECT m.year::INTEGER AS year, m.month::INTEGER AS month, m.day::INTEGER AS day, m.hour::INTEGER AS hour,
       m.num_tweets::BIGINT AS num_tweets, m.num_verified::BIGINT AS num_verified,
       m.total_text_length::BIGINT AS total_text_length, m.most_recent_tweet_id,
       m.num_authors::BIGINT AS num_authors, m.num_hashtags::BIGINT AS num_hashtags,
       m.num_mentioned_country::BIGINT AS num_mentioned_country, t.country AS most_mentioned_country
FROM metrics m JOIN top t
  ON m.year = t.year AND m.month = t.month AND m.day = t.day AND m.hour = t.hour
