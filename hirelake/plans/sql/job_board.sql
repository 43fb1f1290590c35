-- Latest posting per class code, ties broken on the remaining columns (NULL lowest).
SELECT file_name, position, classcode, salary_start, salary_end, start_date, req, benefits, duties, selection,
       experience_length, education_length, application_location
FROM (SELECT *, row_number() OVER (PARTITION BY classcode ORDER BY
        start_date DESC NULLS LAST, file_name DESC NULLS LAST, position DESC NULLS LAST,
        salary_start DESC NULLS LAST, salary_end DESC NULLS LAST, req DESC NULLS LAST, benefits DESC NULLS LAST,
        duties DESC NULLS LAST, selection DESC NULLS LAST, experience_length DESC NULLS LAST,
        education_length DESC NULLS LAST, application_location DESC NULLS LAST) AS rn
      FROM postings WHERE classcode IS NOT NULL)
WHERE rn = 1
