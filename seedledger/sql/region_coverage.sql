-- Rows and distinct non-empty country codes per world region.
SELECT CASE
         WHEN country_iso3 IN ('KEN','TZA','ETH','UGA','RWA','MWI','MOZ','ZMB') THEN 'East Africa'
         WHEN country_iso3 IN ('NGA','GHA','SEN','BFA','MLI','GMB','NER','TGO','TCD') THEN 'West Africa'
         WHEN country_iso3 IN ('MAR','EGY','TUN','DZA','SDN') THEN 'North Africa'
         WHEN country_iso3 IN ('ZAF','BWA','NAM','LSO','SWZ','ZWE') THEN 'Southern Africa'
         WHEN country_iso3 IN ('IND','BGD','PAK','LKA','NPL','BTN') THEN 'South Asia'
         ELSE 'Others' END AS region,
       count(*) AS n_rows,
       count(DISTINCT nullif(country_iso3, '')) AS n_countries
FROM catalogue
GROUP BY region
