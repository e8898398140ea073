-- Rows whose country a rule inferred, per basis, replaced code and inferred code.
SELECT inference_basis, _country_iso3_source AS from_iso3, country_iso3 AS to_iso3, count(*) AS n_rows
FROM catalogue
WHERE country_inferred
GROUP BY inference_basis, _country_iso3_source, country_iso3
ORDER BY n_rows DESC, inference_basis, from_iso3, to_iso3
