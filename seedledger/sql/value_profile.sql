-- Value frequencies per dimension with a rank; top 15 countries, top 20 crops.
WITH base AS (
  SELECT coalesce(nullif(country_iso3, ''), '?') AS country,
         coalesce(nullif(crop, ''), '?') AS crop,
         coalesce(nullif(variety_type, ''), '?') AS variety_type,
         CAST(year_release AS VARCHAR) AS year
  FROM catalogue),
counts AS (
  SELECT 'country' AS dimension, country AS value, count(*) AS n FROM base GROUP BY country
  UNION ALL SELECT 'crop', crop, count(*) FROM base GROUP BY crop
  UNION ALL SELECT 'variety_type', variety_type, count(*) FROM base GROUP BY variety_type
  UNION ALL SELECT 'year', year, count(*) FROM base WHERE year IS NOT NULL GROUP BY year),
ranked AS (
  SELECT dimension, value, n,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value ASC) AS INTEGER) AS rank
  FROM counts)
SELECT * FROM ranked
WHERE NOT (dimension = 'country' AND rank > 15) AND NOT (dimension = 'crop' AND rank > 20)
