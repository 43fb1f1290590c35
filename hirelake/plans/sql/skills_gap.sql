-- Demand per supplied skill against the supplied number of candidates.
WITH s AS (SELECT lower(regexp_replace(skill, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS skill, sum(candidates)::BIGINT AS candidates FROM skill_supply GROUP BY 1),
p AS (SELECT CASE WHEN regexp_matches(req, '(?i)experience with') THEN list_distinct(list_filter(list_transform(string_split_regex(regexp_extract(req, '(?i)experience with([^\n]*)', 1), ',| and '), lambda s: lower(regexp_replace(s, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda s: s <> '')) END AS skills FROM postings),
d AS (SELECT skill, count(*)::BIGINT AS postings FROM (SELECT unnest(skills) AS skill FROM p) GROUP BY skill)
SELECT s.skill, s.candidates, coalesce(d.postings, 0)::BIGINT AS postings, coalesce(d.postings, 0) - s.candidates AS gap
FROM s LEFT JOIN d USING (skill)
