-- Countries with most MAIZE releases or registrations in 2022-2026, top 10.
SELECT country_iso3, count(*) AS n
FROM catalogue
WHERE crop = 'MAIZE' AND country_iso3 IS NOT NULL AND country_iso3 <> ''
  AND release_status IN ('released', 'registered') AND year_release BETWEEN 2022 AND 2026
GROUP BY country_iso3
ORDER BY n DESC, country_iso3
LIMIT 10
