-- Literal mention rows counted per hour and country.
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
)
SELECT year::INTEGER AS year, month::INTEGER AS month, day::INTEGER AS day, hour::INTEGER AS hour,
       country, count(*)::BIGINT AS mentions
FROM mentions GROUP BY year, month, day, hour, country
