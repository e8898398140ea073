-- Trait notes of each maize product hit: its stripped description, then 'key: v1, v2' for each
-- category facet except Region, Year announced, Product Type and Germplasm, keys in first-seen
-- order and values in order, joined by ' | '; null when there is nothing.
WITH pages AS (
  SELECT harvest_id, page, body FROM (
    SELECT harvest_id, page, body, row_number() OVER (PARTITION BY harvest_id, page ORDER BY landed_at) AS rn
    FROM harvest_pages WHERE feed = 'cimmyt_maize' AND page >= 0) WHERE rn = 1),
meta AS (
  SELECT harvest_id, page, body, coalesce(json_valid(body), false) AS valid,
         CASE WHEN coalesce(json_valid(body), false)
              THEN coalesce(json_array_length(json_extract(body, '$.hits')), 0) ELSE 0 END AS n,
         coalesce(TRY_CAST(json_extract_string(body, '$.nbHits') AS DOUBLE), 0) AS nb,
         row_number() OVER (PARTITION BY harvest_id ORDER BY page) - 1 AS k
  FROM pages),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY harvest_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS taken_so_far
  FROM meta),
stops AS (
  SELECT harvest_id,
         least(coalesce(min(k) FILTER (WHERE page <> k), max(k) + 1) - 1,
               coalesce(min(page) FILTER (WHERE NOT valid OR n <= 0) - 1, 2147483647),
               coalesce(min(page) FILTER (WHERE valid AND n > 0 AND taken_so_far >= nb), 2147483647)) AS stop_page
  FROM running GROUP BY harvest_id),
taken AS (
  SELECT m.harvest_id, m.page, m.body, m.n FROM meta m JOIN stops s USING (harvest_id)
  WHERE m.page <= s.stop_page),
hits AS (
  SELECT harvest_id, page, CAST(i AS INTEGER) AS pos, json_extract(body, '$.hits[' || i || ']') AS h
  FROM taken, LATERAL (SELECT unnest(range(CAST(n AS BIGINT))) AS i)),
walk AS (
SELECT harvest_id, page, pos,
       json_extract_string(h, '$.techID') AS "techID",
       json_extract_string(h, '$.objectID') AS "objectID",
       json_extract_string(h, '$.title') AS title,
       json_extract_string(h, '$.descriptionTruncated') AS "descriptionTruncated",
       json_extract_string(h, '$.Url') AS "Url",
       json_extract_string(h, '$.finalPathCategories') AS "finalPathCategories"
FROM hits),
toks AS (
  SELECT harvest_id, page, pos, t.i, t.tok
  FROM walk, LATERAL (SELECT unnest(range(CAST(len(string_split(coalesce("finalPathCategories", ''), ',')) AS BIGINT))) AS i,
                             unnest(string_split(coalesce("finalPathCategories", ''), ',')) AS tok) t),
pairs AS (
  SELECT harvest_id, page, pos, i,
         trim(split_part(trim(tok, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' > ', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS k,
         trim(substring(trim(tok, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), strpos(trim(tok, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' > ') + 3), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS v
  FROM toks WHERE contains(trim(tok, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), ' > ')),
grouped AS (
  SELECT harvest_id, page, pos, k, min(i) AS first_i, string_agg(v, ', ' ORDER BY i) AS vs
  FROM pairs WHERE k NOT IN ('Region', 'Year announced', 'Product Type', 'Germplasm')
  GROUP BY harvest_id, page, pos, k),
facet_text AS (
  SELECT harvest_id, page, pos, list(k || ': ' || vs ORDER BY first_i) AS parts
  FROM grouped GROUP BY harvest_id, page, pos)
SELECT w.harvest_id, w.page, w.pos,
       nullif(array_to_string(list_filter(
         list_concat([trim(coalesce(w."descriptionTruncated", ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))], coalesce(f.parts, [])),
         lambda x: x <> ''), ' | '), '') AS notes
FROM walk w LEFT JOIN facet_text f USING (harvest_id, page, pos)
