-- Postings asking for each skill, per month.
WITH p AS (SELECT date_trunc('month', start_date)::DATE AS month, CASE WHEN regexp_matches(req, '(?i)experience with') THEN list_distinct(list_filter(list_transform(string_split_regex(regexp_extract(req, '(?i)experience with([^\n]*)', 1), ',| and '), lambda s: lower(regexp_replace(s, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda s: s <> '')) END AS skills FROM postings WHERE start_date IS NOT NULL),
e AS (SELECT month, unnest(skills) AS skill FROM p)
SELECT skill, month, count(*)::BIGINT AS postings FROM e GROUP BY 1, 2
