-- Postings and mean salary midpoint per degree and experience, with per-degree subtotals and a grand total.
WITH p AS (
  SELECT education_length, experience_length,
         CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid
  FROM postings)
SELECT education_length, experience_length, CAST(grouping(education_length, experience_length) AS INTEGER) AS grouping_level,
       CAST(count(*) AS BIGINT) AS postings, CAST(count(mid) AS BIGINT) AS with_salary, avg(mid) AS mean_midpoint
FROM p GROUP BY ROLLUP (education_length, experience_length)
