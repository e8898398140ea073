-- Maize lines aimed at Eastern Africa per year, with their sorted names.
SELECT year_release, count(*) AS n,
       coalesce(list_sort(list(variety_name) FILTER (WHERE variety_name IS NOT NULL)), []) AS names
FROM catalogue
WHERE source = 'cimmyt_maize' AND (ecology = 'Eastern Africa' OR country_name = 'Eastern Africa')
GROUP BY year_release
