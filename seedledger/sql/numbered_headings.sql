-- The first 'N. NATIONAL ... VARIETY LIST' heading of each wrapped-table document page,
-- upper-cased, with the text after the page's first 'Species:' line.
WITH p AS (
  SELECT doc_id, page, coalesce(text, '') AS t
  FROM doc_pages
  WHERE doc_id IN (SELECT doc_id FROM source_docs WHERE feed = 'kephis_2025'))
SELECT doc_id, page,
       upper(trim(regexp_extract(t, '(?im)^[ \t]*([0-9]+\.[ \t]+NATIONAL[ \t]+.+?[ \t]+VARIETY[ \t]+LIST)', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
         AS section,
       CASE WHEN regexp_matches(t, '(?im)Species:[ \t]*([^\n]*)$')
            THEN trim(regexp_extract(t, '(?im)Species:[ \t]*([^\n]*)$', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS species
FROM p
WHERE regexp_extract(t, '(?im)^[ \t]*([0-9]+\.[ \t]+NATIONAL[ \t]+.+?[ \t]+VARIETY[ \t]+LIST)', 1) <> ''
