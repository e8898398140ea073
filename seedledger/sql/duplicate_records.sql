-- Record keys held by more than one catalogue row, with the number of distinct row contents.
SELECT source, source_record_id, count(*) AS n_rows,
       count(DISTINCT (source, source_record_id, country_iso3, country_name, crop, crop_latin, variety_name,
                       variety_aliases, variety_type, year_release, breeder, maintainer, status,
                       release_status, ecology, notes, source_url, retrieved_at, country_inferred,
                       inference_basis, review_flags, _country_iso3_source)) AS n_versions,
       count(DISTINCT (source, source_record_id, country_iso3, country_name, crop, crop_latin, variety_name,
                       variety_aliases, variety_type, year_release, breeder, maintainer, status,
                       release_status, ecology, notes, source_url, retrieved_at, country_inferred,
                       inference_basis, review_flags, _country_iso3_source)) = 1 AS identical
FROM catalogue
GROUP BY source, source_record_id
HAVING count(*) > 1
