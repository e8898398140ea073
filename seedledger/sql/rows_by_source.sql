-- Rows per source, largest first.
SELECT source, count(*) AS n_rows
FROM catalogue
GROUP BY source
ORDER BY n_rows DESC, source
