-- Per normalised title: salaried postings, those stating an hourly-looking midpoint (below 1,000), and the annualised mean.
WITH p AS (SELECT nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS position, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings),
r AS (SELECT position, mid, CASE WHEN mid < 1000 THEN mid * 2080 ELSE mid END AS yearly FROM p
      WHERE position IS NOT NULL AND mid IS NOT NULL)
SELECT position, count(*)::BIGINT AS with_salary, count(*) FILTER (WHERE mid < 1000)::BIGINT AS hourly,
       count(*) FILTER (WHERE mid < 1000) / count(*) AS hourly_share, avg(yearly) AS mean_yearly_midpoint
FROM r GROUP BY position
