-- Variety names (upper-cased, not stripped) listed by two or more sources.
SELECT upper(variety_name) AS variety,
       count(DISTINCT source) AS n_sources,
       list_sort(list(DISTINCT source)) AS sources,
       list_sort(list(DISTINCT country_iso3) FILTER (WHERE country_iso3 IS NOT NULL)) AS countries,
       min(year_release) AS first_year
FROM catalogue
WHERE variety_name IS NOT NULL AND variety_name <> ''
GROUP BY upper(variety_name)
HAVING count(DISTINCT source) >= 2
ORDER BY n_sources DESC, first_year ASC NULLS FIRST, variety ASC
LIMIT 30
