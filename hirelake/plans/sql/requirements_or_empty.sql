-- Requirements text with NULL replaced by the empty string.
SELECT coalesce(req, '') AS req_or_empty FROM postings
