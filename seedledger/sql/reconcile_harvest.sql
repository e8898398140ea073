-- Per harvest: the manifest's expected total against the records and pages the walks took.
WITH a_pages AS (
  SELECT harvest_id, page, body FROM (
    SELECT harvest_id, page, body, row_number() OVER (PARTITION BY harvest_id, page ORDER BY landed_at) AS rn
    FROM harvest_pages WHERE feed = 'agra' AND page >= 1) WHERE rn = 1),
a_meta AS (
  SELECT harvest_id, page, body, coalesce(json_valid(body), false) AS valid,
         CASE WHEN coalesce(json_valid(body), false)
              THEN coalesce(json_array_length(json_extract(body, '$.filterdata.data')), 0) ELSE 0 END AS n,
         coalesce(nullif(TRY_CAST(json_extract_string(body, '$.filterdata.last_page') AS DOUBLE), 0), 1) AS lp,
         row_number() OVER (PARTITION BY harvest_id ORDER BY page) AS k
  FROM a_pages),
a_stops AS (
  SELECT harvest_id,
         least(coalesce(min(k) FILTER (WHERE page <> k), max(k) + 1) - 1,
               coalesce(min(page) FILTER (WHERE NOT valid OR n <= 0) - 1, 2147483647),
               coalesce(min(page) FILTER (WHERE valid AND n > 0 AND page >= lp), 2147483647)) AS stop_page
  FROM a_meta GROUP BY harvest_id),
a_taken AS (
  SELECT m.harvest_id, m.page, m.body, m.n FROM a_meta m JOIN a_stops s USING (harvest_id)
  WHERE m.page <= s.stop_page),
c_pages AS (
  SELECT harvest_id, page, body FROM (
    SELECT harvest_id, page, body, row_number() OVER (PARTITION BY harvest_id, page ORDER BY landed_at) AS rn
    FROM harvest_pages WHERE feed = 'cimmyt_maize' AND page >= 0) WHERE rn = 1),
c_meta AS (
  SELECT harvest_id, page, body, coalesce(json_valid(body), false) AS valid,
         CASE WHEN coalesce(json_valid(body), false)
              THEN coalesce(json_array_length(json_extract(body, '$.hits')), 0) ELSE 0 END AS n,
         coalesce(TRY_CAST(json_extract_string(body, '$.nbHits') AS DOUBLE), 0) AS nb,
         row_number() OVER (PARTITION BY harvest_id ORDER BY page) - 1 AS k
  FROM c_pages),
c_running AS (
  SELECT *, sum(n) OVER (PARTITION BY harvest_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS taken_so_far
  FROM c_meta),
c_stops AS (
  SELECT harvest_id,
         least(coalesce(min(k) FILTER (WHERE page <> k), max(k) + 1) - 1,
               coalesce(min(page) FILTER (WHERE NOT valid OR n <= 0) - 1, 2147483647),
               coalesce(min(page) FILTER (WHERE valid AND n > 0 AND taken_so_far >= nb), 2147483647)) AS stop_page
  FROM c_running GROUP BY harvest_id),
c_taken AS (
  SELECT m.harvest_id, m.page, m.body, m.n FROM c_meta m JOIN c_stops s USING (harvest_id)
  WHERE m.page <= s.stop_page),
taken AS (SELECT harvest_id, page, n FROM a_taken UNION ALL SELECT harvest_id, page, n FROM c_taken),
fetched AS (SELECT harvest_id, sum(n) AS fetched, count(*) FILTER (WHERE n > 0) AS pages_used
            FROM taken GROUP BY harvest_id),
landed AS (SELECT harvest_id, count(DISTINCT page) AS pages_landed, min(feed) AS page_feed
           FROM harvest_pages GROUP BY harvest_id),
manifest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY harvest_id
                                 ORDER BY completed_at DESC NULLS LAST, expected_total DESC NULLS LAST,
                                          started_at DESC, feed DESC) AS rn
    FROM harvest_manifests) WHERE rn = 1)
SELECT coalesce(m.harvest_id, l.harvest_id) AS harvest_id, coalesce(m.feed, l.page_feed) AS feed,
       m.expected_total, CAST(coalesce(f.fetched, 0) AS BIGINT) AS fetched,
       coalesce(f.pages_used, 0) AS pages_used, coalesce(l.pages_landed, 0) AS pages_landed,
       m.completed_at IS NOT NULL AS complete,
       CASE WHEN m.expected_total IS NOT NULL THEN coalesce(f.fetched, 0) = m.expected_total END AS matches
FROM manifest m FULL OUTER JOIN landed l ON m.harvest_id = l.harvest_id
LEFT JOIN fetched f ON f.harvest_id = coalesce(m.harvest_id, l.harvest_id)
