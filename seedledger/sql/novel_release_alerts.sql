-- New recent releases of staple crops in priority countries, candidates kept.
SELECT country_iso3, crop, variety_name, year_release, breeder, source, source_record_id, release_status
FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM catalogue_prev p
                  WHERE p.source = c.source AND p.source_record_id = c.source_record_id)
  AND year_release >= 2025
  AND country_iso3 IN ('KEN','TZA','ETH','GHA','NGA','SEN','BFA','IND','BGD','PAK','LKA')
  AND crop IN ('MAIZE','RICE','SORGHUM','PEARL MILLET','COWPEA','BEAN','GROUNDNUT','CASSAVA','SWEET POTATO','WHEAT')
  AND (release_status IS NULL OR release_status NOT IN ('closed', 'withdrawn'))
ORDER BY year_release DESC, country_iso3, crop, variety_name
