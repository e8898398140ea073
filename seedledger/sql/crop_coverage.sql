-- Top 25 crops by rows with the exact number of distinct countries.
SELECT crop, count(*) AS n, count(DISTINCT country_iso3) AS countries
FROM catalogue
GROUP BY crop
ORDER BY n DESC, crop ASC NULLS FIRST
LIMIT 25
