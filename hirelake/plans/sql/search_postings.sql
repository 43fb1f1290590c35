-- The ten files that match each skill name best, by Okapi BM25 over runs of letters and digits.
WITH f AS (SELECT path, list_transform(regexp_extract_all(value, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM text_files),
s AS (SELECT count(*) AS files, avg(len(words)) AS mean FROM f),
o AS (SELECT path, n_words, word, count(*) AS times
      FROM (SELECT path, len(words) AS n_words, unnest(words) AS word FROM f) GROUP BY ALL),
h AS (SELECT word, count(*) AS holding FROM o GROUP BY word),
p AS (SELECT DISTINCT lower(regexp_replace(skill, '^\s+|\s+$', '', 'g')) AS phrase FROM skill_supply),
q AS (SELECT phrase, unnest(list_distinct(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+'))) AS word FROM p),
m AS (SELECT phrase, path, round(sum(ln(1 + (files - holding + 0.5) / (holding + 0.5)) * 2.2 * times
                                     / (times + 1.2 * (0.25 + 0.75 * n_words / mean))), 6) AS score
      FROM q JOIN o USING (word) JOIN h USING (word) CROSS JOIN s GROUP BY phrase, path)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, path) AS rank, path, score
FROM m QUALIFY rank <= 10
