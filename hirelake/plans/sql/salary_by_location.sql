-- Postings and mean salary midpoint per trimmed application location.
WITH p AS (SELECT nullif(regexp_replace(application_location, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS location, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings)
SELECT location, count(*)::BIGINT AS postings, count(mid)::BIGINT AS with_salary, avg(mid) AS mean_midpoint
FROM p WHERE location IS NOT NULL GROUP BY location
