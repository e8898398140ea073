WITH cells_before AS (
  SELECT * FROM (
    SELECT source, source_record_id, COLUMNS(* EXCLUDE (source, source_record_id, retrieved_at))::VARCHAR FROM catalogue_prev)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (source, source_record_id))))),
cells_after AS (
  SELECT * FROM (
    SELECT source, source_record_id, COLUMNS(* EXCLUDE (source, source_record_id, retrieved_at))::VARCHAR FROM catalogue)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (source, source_record_id))))),
differing AS (
  (SELECT DISTINCT * FROM cells_before EXCEPT SELECT * FROM cells_after)
  UNION (SELECT DISTINCT * FROM cells_after EXCEPT SELECT * FROM cells_before)),
changed AS (SELECT source, source_record_id, list(DISTINCT col) AS cols FROM differing GROUP BY ALL),
before AS (SELECT DISTINCT source, source_record_id FROM catalogue_prev),
after AS (SELECT DISTINCT source, source_record_id FROM catalogue)
SELECT source, source_record_id,
       CASE WHEN b.source IS NULL THEN 'added' WHEN a.source IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.source IS NULL OR a.source IS NULL THEN []::VARCHAR[] ELSE list_filter(
         ['country_iso3', 'country_name', 'crop', 'crop_latin', 'variety_name', 'variety_aliases', 'variety_type',
          'year_release', 'breeder', 'maintainer', 'status', 'release_status', 'ecology', 'notes', 'source_url',
          'country_inferred', 'inference_basis', 'review_flags', '_country_iso3_source'],
         lambda c: list_contains(cols, c)) END AS changed_columns
FROM changed LEFT JOIN before b USING (source, source_record_id) LEFT JOIN after a USING (source, source_record_id)
