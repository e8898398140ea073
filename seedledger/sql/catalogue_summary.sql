-- One row: rows, distinct countries and crops (empty counted as '?'), year span, inferences.
SELECT count(*) AS n_rows,
       count(DISTINCT coalesce(nullif(country_iso3, ''), '?')) AS n_countries,
       count(DISTINCT coalesce(nullif(crop, ''), '?')) AS n_crops,
       min(year_release) AS min_year,
       max(year_release) AS max_year,
       count(*) FILTER (WHERE country_inferred) AS n_inferred
FROM catalogue
