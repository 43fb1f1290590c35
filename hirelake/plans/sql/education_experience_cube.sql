-- Postings and mean salary midpoint for every combination of degree and experience, with all subtotals.
WITH p AS (
  SELECT education_length, experience_length,
         CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid
  FROM postings)
SELECT education_length, experience_length, CAST(grouping(education_length, experience_length) AS INTEGER) AS grouping_level,
       CAST(count(*) AS BIGINT) AS postings, avg(mid) AS mean_midpoint
FROM p GROUP BY CUBE (education_length, experience_length)
