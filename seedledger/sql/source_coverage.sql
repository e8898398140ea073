-- Per source: rows, distinct non-empty crops and countries, year span, farmer varieties.
SELECT source, count(*) AS n_rows,
       count(DISTINCT nullif(crop, '')) AS n_crops,
       count(DISTINCT nullif(country_iso3, '')) AS n_countries,
       min(year_release) AS min_year, max(year_release) AS max_year,
       count(*) FILTER (WHERE variety_type = 'farmer') AS n_farmer
FROM catalogue
GROUP BY source
