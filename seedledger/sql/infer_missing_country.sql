-- Regional-catalogue rows without a country, with the country the first matching rule gives:
-- name prefixes ISRIZ (SEN), ARICA-IER (MLI), GMB LS (GMB), else breeder code CRI (GHA).
WITH c AS (
  SELECT source_record_id, variety_name, breeder, coalesce(variety_name, '') AS name,
         upper(trim(coalesce(breeder, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS code
  FROM catalogue WHERE source = 'ecowas' AND (country_iso3 IS NULL OR country_iso3 = '')),
r AS (
  SELECT *,
         CASE WHEN regexp_matches(name, '(?i)^ISRIZ') THEN 'SEN'
              WHEN regexp_matches(name, '(?i)^ARICA[- ]IER') THEN 'MLI'
              WHEN regexp_matches(name, '(?i)^GMB[\s\-]LS') THEN 'GMB'
              WHEN code = 'CRI' THEN 'GHA' END AS iso3,
         CASE WHEN regexp_matches(name, '(?i)^ISRIZ') THEN 'read from the name ' || name || ': the rice lines of Senegal''s research institute are numbered this way'
              WHEN regexp_matches(name, '(?i)^ARICA[- ]IER') THEN 'read from the name ' || name || ': lines with this suffix were released by Mali''s institute'
              WHEN regexp_matches(name, '(?i)^GMB[\s\-]LS') THEN 'read from the name ' || name || ': the country code of the Gambia stands in front'
              WHEN code = 'CRI' THEN 'the breeder column holds only the code of a Ghanaian institute' END AS basis
  FROM c)
SELECT source_record_id, variety_name, breeder, iso3 AS country_iso3, iso3 IS NOT NULL AS inferred, basis
FROM r
