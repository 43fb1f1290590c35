-- Monthly count, mean and exact median of salary midpoints.
WITH p AS (SELECT date_trunc('month', start_date)::DATE AS month, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings)
SELECT month, count(*)::BIGINT AS postings, avg(mid) AS mean_midpoint, quantile_cont(mid, 0.5) AS median_midpoint
FROM p WHERE month IS NOT NULL AND mid IS NOT NULL GROUP BY month
