-- Mean midpoint per skill and its difference from the overall mean.
WITH p AS (SELECT CASE WHEN regexp_matches(req, '(?i)experience with') THEN list_distinct(list_filter(list_transform(string_split_regex(regexp_extract(req, '(?i)experience with([^\n]*)', 1), ',| and '), lambda s: lower(regexp_replace(s, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda s: s <> '')) END AS skills, CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL THEN (salary_start + salary_end) / 2 END AS mid FROM postings),
e AS (SELECT unnest(skills) AS skill, mid FROM p),
o AS (SELECT avg(mid) AS overall FROM p)
SELECT skill, count(*)::BIGINT AS postings, count(mid)::BIGINT AS with_salary, avg(mid) AS mean_midpoint,
       avg(mid) - (SELECT overall FROM o) AS premium
FROM e GROUP BY skill
