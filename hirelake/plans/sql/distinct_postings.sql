-- Each distinct posting row once.
SELECT DISTINCT file_name, position, classcode, salary_start, salary_end, start_date, req, benefits, duties,
       selection, experience_length, education_length, application_location
FROM postings
