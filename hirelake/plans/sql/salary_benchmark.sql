-- Count, min, exact median and max salary midpoint per normalised title, dense-ranked by median.
WITH p AS (SELECT nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS pos, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings),
s AS (SELECT pos AS position, count(*)::BIGINT AS postings, min(mid) AS min_midpoint,
             quantile_cont(mid, 0.5) AS median_midpoint, max(mid) AS max_midpoint
      FROM p WHERE pos IS NOT NULL AND mid IS NOT NULL GROUP BY pos)
SELECT *, dense_rank() OVER (ORDER BY median_midpoint DESC)::INTEGER AS rank FROM s
