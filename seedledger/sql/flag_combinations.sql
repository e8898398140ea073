-- Rows per whole non-empty review-flag string.
SELECT review_flags, count(*) AS n
FROM catalogue
WHERE review_flags IS NOT NULL AND review_flags <> ''
GROUP BY review_flags
ORDER BY n DESC, review_flags
