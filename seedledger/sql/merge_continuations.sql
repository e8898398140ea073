-- Wrapped rows of Kenyan tables joined onto the row they continue: blank rows dropped; a row
-- with an empty first cell appends each non-empty cell, with a space, to the same position of
-- the row before it (up to that row's width); a continuation with no row before it is dropped.
WITH r AS (
  SELECT r.doc_id, r.page, r.table_idx, r.row_idx,
         list_transform(r.cells, lambda c: replace(trim(coalesce(c, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), chr(10), ' ')) AS cells
  FROM doc_rows r WHERE r.doc_id IN (SELECT doc_id FROM source_docs WHERE feed = 'kephis_2025')),
kept AS (SELECT * FROM r WHERE len(list_filter(cells, lambda c: c <> '')) > 0),
grouped AS (
  SELECT *, max(CASE WHEN cells[1] <> '' THEN row_idx END) OVER (
              PARTITION BY doc_id, page, table_idx ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS grp
  FROM kept),
starts AS (SELECT doc_id, page, table_idx, grp, len(cells) AS width FROM grouped WHERE row_idx = grp),
cells AS (
  SELECT g.doc_id, g.page, g.table_idx, g.grp, g.row_idx, p.i, g.cells[p.i + 1] AS c
  FROM grouped g JOIN starts s USING (doc_id, page, table_idx, grp),
       LATERAL (SELECT unnest(range(CAST(s.width AS BIGINT))) AS i) p),
merged AS (
  SELECT doc_id, page, table_idx, grp, i,
         coalesce(string_agg(c, ' ' ORDER BY row_idx) FILTER (WHERE c IS NOT NULL AND c <> ''), '') AS cell
  FROM cells GROUP BY doc_id, page, table_idx, grp, i)
SELECT s.doc_id, s.page, s.table_idx, s.grp AS row_idx,
       coalesce(list(m.cell ORDER BY m.i) FILTER (WHERE m.i IS NOT NULL), []) AS cells
FROM starts s LEFT JOIN merged m USING (doc_id, page, table_idx, grp)
GROUP BY s.doc_id, s.page, s.table_idx, s.grp
