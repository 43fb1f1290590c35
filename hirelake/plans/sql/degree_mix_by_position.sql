-- Share of each stated degree among the postings of each normalised title.
WITH p AS (SELECT nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS position, education_length FROM postings),
c AS (SELECT position, education_length, count(*)::BIGINT AS postings FROM p WHERE position IS NOT NULL GROUP BY 1, 2)
SELECT position, education_length, postings, postings / sum(postings) OVER (PARTITION BY position) AS share FROM c
