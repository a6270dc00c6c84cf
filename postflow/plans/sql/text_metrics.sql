-- Per distinct text: length, literal and corrected hashtag counts.
SELECT text, length(text)::INTEGER AS text_length,
       len(regexp_extract_all(text, '\s+#'))::INTEGER AS hashtag_count_literal,
       len(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '(?:^|\s)#([\p{L}\p{N}_]+)', 1))::INTEGER AS hashtag_count
FROM (SELECT DISTINCT text FROM landing_posts WHERE text IS NOT NULL)
