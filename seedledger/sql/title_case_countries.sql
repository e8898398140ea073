-- Seed-catalogue country names in title case (a capital after any non-letter), per raw value,
-- over every record of every valid, distinct page.
WITH pages AS (
  SELECT body FROM (
    SELECT body, row_number() OVER (PARTITION BY harvest_id, page ORDER BY landed_at) AS rn
    FROM harvest_pages WHERE feed = 'agra') WHERE rn = 1 AND json_valid(body)),
recs AS (SELECT unnest(json_extract(body, '$.filterdata.data[*]')) AS r FROM pages),
raw AS (SELECT json_extract_string(r, '$.seedcountryname') AS raw_country FROM recs),
counted AS (SELECT raw_country, count(*) AS n_records, trim(coalesce(raw_country, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s
            FROM raw GROUP BY raw_country)
SELECT raw_country,
       array_to_string(list_transform(range(CAST(length(s) AS BIGINT)), lambda i:
           CASE WHEN i = 0 OR NOT regexp_matches(substring(s, CAST(i AS INTEGER), 1), '^\pL$')
                THEN upper(substring(s, CAST(i + 1 AS INTEGER), 1))
                ELSE lower(substring(s, CAST(i + 1 AS INTEGER), 1)) END), '') AS country_name,
       n_records
FROM counted
