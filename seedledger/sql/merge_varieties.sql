WITH named AS (
  SELECT *, regexp_replace(upper(variety_name), '[^\p{L}\p{Nd}]', '', 'g') AS match_name FROM catalogue),
spelt AS (
  SELECT country_iso3, crop, match_name, variety_name, count(*) AS n
  FROM named WHERE match_name <> '' GROUP BY ALL),
best AS (
  SELECT country_iso3, crop, match_name, variety_name FROM spelt
  QUALIFY row_number() OVER (PARTITION BY country_iso3, crop, match_name ORDER BY n DESC, variety_name) = 1)
SELECT n.country_iso3, n.crop, n.match_name, any_value(b.variety_name) AS variety_name,
       list_sort(list(DISTINCT n.variety_name)) AS spellings, list_sort(list(DISTINCT n.source)) AS sources,
       count(*) AS n_records, min(n.year_release) AS first_year, max(n.year_release) AS last_year
FROM named n JOIN best b ON n.country_iso3 IS NOT DISTINCT FROM b.country_iso3 AND n.crop = b.crop
  AND n.match_name = b.match_name
GROUP BY n.country_iso3, n.crop, n.match_name
