-- Maize released or registered in Kenya since 2023.
SELECT source, source_record_id, variety_name, year_release, breeder, release_status
FROM catalogue
WHERE crop = 'MAIZE' AND country_iso3 = 'KEN' AND year_release >= 2023
  AND release_status IN ('released', 'registered')
