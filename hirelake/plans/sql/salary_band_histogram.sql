-- Postings per salary-midpoint band of 10,000.
WITH p AS (SELECT CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings)
SELECT (floor(mid / 10000) * 10000)::DOUBLE AS band_start, count(*)::BIGINT AS postings
FROM p WHERE mid IS NOT NULL GROUP BY 1
