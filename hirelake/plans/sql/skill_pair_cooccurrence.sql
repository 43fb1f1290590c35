-- How often two different skills are asked for in the same posting.
WITH p AS (SELECT row_number() OVER () AS id, CASE WHEN regexp_matches(req, '(?i)experience with') THEN list_distinct(list_filter(list_transform(string_split_regex(regexp_extract(req, '(?i)experience with([^\n]*)', 1), ',| and '), lambda s: lower(regexp_replace(s, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda s: s <> '')) END AS skills FROM postings),
e AS (SELECT id, unnest(skills) AS skill FROM p)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS postings
FROM e a JOIN e b ON a.id = b.id AND a.skill < b.skill GROUP BY 1, 2
