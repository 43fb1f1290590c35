-- Row count per failed validation rule, and of rows failing none.
WITH r AS (
  SELECT (position IS NULL OR regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS no_position,
         (salary_start IS NULL AND salary_end IS NULL) AS no_salary,
         ((salary_start IS NULL) <> (salary_end IS NULL)) AS partial_salary,
         coalesce(salary_start > salary_end, false) AS reversed_salary,
         (start_date IS NULL) AS no_start_date,
         (classcode IS NULL OR classcode = '') AS no_classcode
  FROM postings)
SELECT 'no_position' AS reason, count(*) FILTER (WHERE no_position)::BIGINT AS postings FROM r
UNION ALL SELECT 'no_salary', count(*) FILTER (WHERE no_salary) FROM r
UNION ALL SELECT 'partial_salary', count(*) FILTER (WHERE partial_salary) FROM r
UNION ALL SELECT 'reversed_salary', count(*) FILTER (WHERE reversed_salary) FROM r
UNION ALL SELECT 'no_start_date', count(*) FILTER (WHERE no_start_date) FROM r
UNION ALL SELECT 'no_classcode', count(*) FILTER (WHERE no_classcode) FROM r
UNION ALL SELECT 'valid', count(*) FILTER (WHERE NOT (no_position OR no_salary OR partial_salary OR reversed_salary OR no_start_date OR no_classcode)) FROM r
