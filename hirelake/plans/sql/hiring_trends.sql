-- Postings per normalised title and month, with the change from that title's previous month with postings.
WITH p AS (SELECT nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS pos, date_trunc('month', start_date)::DATE AS month FROM postings),
m AS (SELECT pos, month, count(*)::BIGINT AS postings FROM p WHERE pos IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT pos AS position, month, postings,
       lag(month) OVER (PARTITION BY pos ORDER BY month) AS prev_month,
       postings - lag(postings) OVER (PARTITION BY pos ORDER BY month) AS change
FROM m
