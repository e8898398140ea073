-- Records taken by the paged-catalogue walk: pages 1, 2, ... of each harvest (each page once);
-- stop before a missing page, an invalid body or an empty page; stop after a page whose number
-- reaches its last_page (missing, null or 0 meaning 1).
WITH pages AS (
  SELECT harvest_id, page, body FROM (
    SELECT harvest_id, page, body, row_number() OVER (PARTITION BY harvest_id, page ORDER BY landed_at) AS rn
    FROM harvest_pages WHERE feed = 'agra' AND page >= 1) WHERE rn = 1),
meta AS (
  SELECT harvest_id, page, body, coalesce(json_valid(body), false) AS valid,
         CASE WHEN coalesce(json_valid(body), false)
              THEN coalesce(json_array_length(json_extract(body, '$.filterdata.data')), 0) ELSE 0 END AS n,
         coalesce(nullif(TRY_CAST(json_extract_string(body, '$.filterdata.last_page') AS DOUBLE), 0), 1) AS lp,
         row_number() OVER (PARTITION BY harvest_id ORDER BY page) AS k
  FROM pages),
stops AS (
  SELECT harvest_id,
         least(coalesce(min(k) FILTER (WHERE page <> k), max(k) + 1) - 1,
               coalesce(min(page) FILTER (WHERE NOT valid OR n <= 0) - 1, 2147483647),
               coalesce(min(page) FILTER (WHERE valid AND n > 0 AND page >= lp), 2147483647)) AS stop_page
  FROM meta GROUP BY harvest_id),
taken AS (
  SELECT m.harvest_id, m.page, m.body, m.n FROM meta m JOIN stops s USING (harvest_id)
  WHERE m.page <= s.stop_page),
recs AS (
  SELECT harvest_id, page, CAST(i AS INTEGER) AS pos,
         json_extract(body, '$.filterdata.data[' || i || ']') AS r
  FROM taken, LATERAL (SELECT unnest(range(CAST(n AS BIGINT))) AS i))
SELECT harvest_id, page, pos,
       TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
       json_extract_string(r, '$.seedcountryname') AS seedcountryname,
       json_extract_string(r, '$.seedcropname') AS seedcropname,
       json_extract_string(r, '$.varietyname') AS varietyname,
       json_extract_string(r, '$.commercialnames') AS commercialnames,
       json_extract_string(r, '$.releasingentity') AS releasingentity,
       json_extract_string(r, '$.seedtypename') AS seedtypename,
       json_extract_string(r, '$.yearofrelease') AS yearofrelease,
       json_extract_string(r, '$.maintainer') AS maintainer,
       json_extract_string(r, '$.seedcommerciallevelsname') AS seedcommerciallevelsname,
       json_extract_string(r, '$.regions') AS regions,
       json_extract_string(r, '$.allspecialattributes') AS allspecialattributes
FROM recs
