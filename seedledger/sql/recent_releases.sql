-- Releases and registrations from 2024 in fourteen priority countries.
SELECT country_iso3, crop, variety_name, year_release, breeder, source
FROM catalogue
WHERE year_release >= 2024 AND release_status IN ('released', 'registered')
  AND country_iso3 IN ('KEN','TZA','ETH','GHA','NGA','SEN','BFA','IND','BGD','PAK','LKA','ZAF','MAR','EGY')
ORDER BY year_release DESC, country_iso3, crop
