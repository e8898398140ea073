-- Occurrences of each single review flag, suffix kept.
SELECT flag, count(*) AS n
FROM (SELECT unnest(string_split(review_flags, ';')) AS flag FROM catalogue WHERE review_flags IS NOT NULL)
WHERE flag <> ''
GROUP BY flag
ORDER BY n DESC, flag
