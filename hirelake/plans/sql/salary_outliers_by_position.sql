-- Postings whose midpoint lies beyond 1.5 interquartile ranges of their title's quartiles.
WITH p AS (SELECT nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS position, classcode, file_name, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS midpoint FROM postings),
r AS (SELECT * FROM p WHERE position IS NOT NULL AND midpoint IS NOT NULL),
q AS (SELECT position, quantile_cont(midpoint, 0.25) AS q1, quantile_cont(midpoint, 0.75) AS q3
      FROM r GROUP BY position HAVING count(*) >= 4)
SELECT r.position, classcode, file_name, midpoint, q1, q3
FROM r JOIN q USING (position)
WHERE midpoint < q1 - 1.5 * (q3 - q1) OR midpoint > q3 + 1.5 * (q3 - q1)
