-- Share of postings by how people apply.
WITH p AS (SELECT regexp_replace(application_location, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS loc FROM postings),
c AS (SELECT CASE WHEN loc IS NULL OR loc = '' THEN 'none' WHEN contains(loc, '@') THEN 'email'
                  WHEN lower(loc) = 'remote' THEN 'remote' ELSE 'place' END AS channel FROM p)
SELECT channel, count(*)::BIGINT AS postings, count(*) / (SELECT count(*) FROM postings) AS share FROM c GROUP BY channel
