-- Postings and mean midpoint by integer years of experience asked for.
WITH p AS (SELECT regexp_replace(experience_length, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS e, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings),
y AS (SELECT TRY_CAST(regexp_extract(e, '^([0-9]+)\+? (?i:years|year)$', 1) AS INTEGER) AS years, mid
      FROM p WHERE regexp_full_match(e, '([0-9]+)\+? (?i:years|year)'))
SELECT years, count(*)::BIGINT AS postings, count(mid)::BIGINT AS with_salary, avg(mid) AS mean_midpoint
FROM y WHERE years IS NOT NULL GROUP BY years
