-- Versions of each class code's title and pay: runs of dates on which the greatest posting has equal terms.
WITH d AS (SELECT classcode, start_date, position, salary_start, salary_end,
                  row_number() OVER (PARTITION BY classcode, start_date ORDER BY file_name DESC NULLS LAST,
                    position DESC NULLS LAST, salary_start DESC NULLS LAST, salary_end DESC NULLS LAST) AS place
           FROM postings WHERE classcode <> '' AND start_date IS NOT NULL),
t AS (SELECT classcode, start_date, salary_start, salary_end,
             nullif(upper(regexp_replace(regexp_replace(position, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS pos
      FROM d WHERE place = 1),
c AS (SELECT *, start_date = min(start_date) OVER (PARTITION BY classcode)
               OR pos IS DISTINCT FROM lag(pos) OVER w OR salary_start IS DISTINCT FROM lag(salary_start) OVER w
               OR salary_end IS DISTINCT FROM lag(salary_end) OVER w AS changed
      FROM t WINDOW w AS (PARTITION BY classcode ORDER BY start_date))
SELECT classcode, start_date AS valid_from,
       (lead(start_date) OVER (PARTITION BY classcode ORDER BY start_date) - INTERVAL 1 DAY)::DATE AS valid_to,
       pos AS position, salary_start, salary_end
FROM c WHERE changed
