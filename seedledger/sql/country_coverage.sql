-- Top 25 (country code, country name) pairs by rows, names exactly as stored.
SELECT country_iso3, country_name, count(*) AS n
FROM catalogue
WHERE country_iso3 IS NOT NULL
GROUP BY country_iso3, country_name
ORDER BY n DESC, country_iso3 ASC NULLS FIRST, country_name ASC NULLS FIRST
LIMIT 25
