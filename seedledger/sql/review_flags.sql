-- Each catalogue row's review flags in fixed order: placeholder country; without a country,
-- multi-country brand, regional release or no country; partial Kenyan extract with the missing
-- fields; digit-only variety name.
WITH c AS (
  SELECT *, trim(coalesce(variety_name, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS stripped FROM catalogue)
SELECT source, source_record_id, variety_name, country_iso3,
       list_filter([
         CASE WHEN source = 'agra' AND country_iso3 = 'TST' THEN 'agra_test_country' END,
         CASE WHEN country_iso3 IS NULL OR country_iso3 = '' THEN
           CASE WHEN source = 'ecowas' AND regexp_matches(coalesce(variety_name, ''),
                    '(?i)^(ARIZE(?:[^\pL\pN_]|$)|KAFACI|ARICA[- ]RP|FENGYOU|WINALL|SEMAX|DJITABA$|DKA[- ]?M\p{Nd})')
                  THEN 'multi_country_brand'
                WHEN source = 'cimmyt_maize' THEN 'regional_release'
                ELSE 'no_country' END END,
         CASE WHEN source = 'kephis_2025'
                   AND (variety_name IS NULL OR variety_name = '' OR year_release IS NULL
                        OR breeder IS NULL OR breeder = '')
              THEN 'kephis_partial_extract:' || array_to_string(list_filter([
                     CASE WHEN variety_name IS NULL OR variety_name = '' THEN 'variety_name' END,
                     CASE WHEN year_release IS NULL THEN 'year_release' END,
                     CASE WHEN breeder IS NULL OR breeder = '' THEN 'breeder' END], lambda x: x IS NOT NULL), ',')
         END,
         CASE WHEN stripped <> '' AND regexp_matches(stripped, '^\p{Nd}+$') THEN 'variety_name_is_digit_only' END
       ], lambda x: x IS NOT NULL) AS flags
FROM c
