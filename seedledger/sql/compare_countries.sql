-- Rows of WHEAT per named country, zero when a country has none.
SELECT w.country_iso3, count(c.country_iso3) AS n
FROM (VALUES ('IND'), ('PAK'), ('BGD')) AS w(country_iso3)
LEFT JOIN catalogue c ON c.country_iso3 = w.country_iso3 AND c.crop = 'WHEAT'
GROUP BY w.country_iso3
