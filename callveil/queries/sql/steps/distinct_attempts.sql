-- Every delivery attempt once.
SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS succeeded FROM delivery_attempts
