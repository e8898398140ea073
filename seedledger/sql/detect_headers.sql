-- The header row of each table: the first of its three lowest rows that the feed's rule accepts
-- (fixed layout: first cell 'Name of Variety'; wrapped layout: joined cells mention 'variety'
-- and 'year' or 'release'), with cells cleaned.
WITH r AS (
  SELECT d.feed, r.doc_id, r.page, r.table_idx, r.row_idx,
         list_transform(r.cells, lambda c: replace(trim(coalesce(c, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), chr(10), ' ')) AS cells
  FROM doc_rows r JOIN source_docs d USING (doc_id)
  WHERE d.feed IN ('ghana_2019', 'kephis_2025')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, page, table_idx ORDER BY row_idx) AS rn,
         lower(array_to_string(cells, ' | ')) AS joined
  FROM r),
hits AS (
  SELECT * FROM ranked
  WHERE rn <= 3
    AND ((feed = 'ghana_2019' AND coalesce(cells[1] = 'Name of Variety', false))
         OR (feed = 'kephis_2025' AND contains(joined, 'variety')
             AND (contains(joined, 'year') OR contains(joined, 'release')))))
SELECT doc_id, page, table_idx, min(row_idx) AS header_row, arg_min(cells, row_idx) AS header
FROM hits
GROUP BY doc_id, page, table_idx
