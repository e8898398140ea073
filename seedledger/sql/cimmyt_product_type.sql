-- Variety type of each maize product hit from its first Product Type facet, and the year of
-- its first Year announced facet.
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
facets AS (
  SELECT harvest_id, page, pos,
         list_filter(list_transform(string_split(coalesce("finalPathCategories", ''), ','),
                                    lambda t: trim(t)), lambda t: contains(t, ' > ')) AS toks
  FROM walk),
firsts AS (
  SELECT harvest_id, page, pos,
         list_filter(toks, lambda t: trim(split_part(t, ' > ', 1)) = 'Product Type')[1] AS pt_tok,
         list_filter(toks, lambda t: trim(split_part(t, ' > ', 1)) = 'Year announced')[1] AS ya_tok
  FROM facets),
vals AS (
  SELECT harvest_id, page, pos,
         trim(substring(pt_tok, strpos(pt_tok, ' > ') + 3)) AS product_type,
         trim(substring(ya_tok, strpos(ya_tok, ' > ') + 3)) AS ya
  FROM firsts)
SELECT harvest_id, page, pos, product_type,
       CASE product_type WHEN 'Open-pollinated variety (OPV)' THEN 'opv'
                         WHEN 'Single-cross hybrid' THEN 'hybrid'
                         WHEN 'Three-way cross hybrid' THEN 'hybrid' END AS variety_type,
       CAST(nullif(regexp_extract(' ' || ya || ' ', '(?:^|[^\pL\pN_])((?:19|20)[0-9]{2})(?:[^\pL\pN_]|$)', 1), '')
            AS INTEGER) AS year_announced
FROM vals
