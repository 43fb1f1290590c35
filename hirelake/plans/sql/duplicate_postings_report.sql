-- Posting rows that occur more than once, with their number of copies.
SELECT file_name, position, classcode, salary_start, salary_end, start_date, req, benefits, duties, selection,
       experience_length, education_length, application_location, count(*)::BIGINT AS copies
FROM postings GROUP BY ALL HAVING count(*) > 1
