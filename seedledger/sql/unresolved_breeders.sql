-- Breeders of rows that lack a country, with the countries of the same breeders elsewhere.
WITH keyed AS (
  SELECT upper(trim(regexp_replace(breeder, '[\s\x0B\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g'))) AS breeder_key, source, country_iso3,
         coalesce(trim(country_iso3), '') IN ('', 'TST') AS lacks, country_inferred
  FROM catalogue),
unresolved AS (
  SELECT breeder_key, count(*) AS n_rows, list_sort(list(DISTINCT source)) AS sources
  FROM keyed WHERE lacks AND source <> 'cimmyt_maize' AND breeder_key <> '' GROUP BY breeder_key),
evidence AS (
  SELECT breeder_key, country_iso3, count(*) AS n FROM keyed WHERE NOT lacks AND NOT country_inferred GROUP BY ALL)
SELECT u.breeder_key, u.n_rows, u.sources,
       coalesce((SELECT list({'country_iso3': e.country_iso3, 'n_rows': e.n} ORDER BY e.n DESC, e.country_iso3)
                 FROM evidence e WHERE e.breeder_key = u.breeder_key), []) AS countries
FROM unresolved u
