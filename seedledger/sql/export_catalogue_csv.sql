-- The catalogue written as a flat CSV and read back as text: '' and null read back alike
-- (as null), years as digits, the inference flag as true or false.
SELECT nullif(source, '') AS source,
       nullif(source_record_id, '') AS source_record_id,
       nullif(country_iso3, '') AS country_iso3,
       nullif(country_name, '') AS country_name,
       nullif(crop, '') AS crop,
       nullif(crop_latin, '') AS crop_latin,
       nullif(variety_name, '') AS variety_name,
       nullif(variety_aliases, '') AS variety_aliases,
       nullif(variety_type, '') AS variety_type,
       CAST(year_release AS VARCHAR) AS year_release,
       nullif(breeder, '') AS breeder,
       nullif(maintainer, '') AS maintainer,
       nullif(status, '') AS status,
       nullif(release_status, '') AS release_status,
       nullif(ecology, '') AS ecology,
       nullif(notes, '') AS notes,
       nullif(source_url, '') AS source_url,
       nullif(retrieved_at, '') AS retrieved_at,
       CASE WHEN country_inferred THEN 'true' WHEN NOT country_inferred THEN 'false' END AS country_inferred,
       nullif(inference_basis, '') AS inference_basis,
       nullif(review_flags, '') AS review_flags,
       nullif(_country_iso3_source, '') AS _country_iso3_source
FROM catalogue
