-- Numbered 'N. NAME (latin)' headings of regional documents as page ranges: a number starts
-- at its first line, and ends one page before the next later-starting section or at the
-- document's last page.  The species runs from the first '(' to the last ')' on the line.
WITH lines AS (
  SELECT p.doc_id, p.page, l.pos, l.line
  FROM doc_pages p,
       LATERAL (SELECT generate_subscripts(string_split(coalesce(p.text, ''), chr(10)), 1) AS pos,
                       unnest(string_split(coalesce(p.text, ''), chr(10))) AS line) l
  WHERE p.doc_id IN (SELECT doc_id FROM source_docs WHERE feed = 'ecowas')),
heads AS (
  SELECT doc_id, page, pos,
         TRY_CAST(regexp_extract(line, '^[ \t]*([0-9]+)\.[ \t]*([^(]*?)[ \t]*\((.*)\)[^)]*$', 1) AS INTEGER) AS num,
         trim(regexp_extract(line, '^[ \t]*([0-9]+)\.[ \t]*([^(]*?)[ \t]*\((.*)\)[^)]*$', 2), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS name,
         trim(regexp_extract(line, '^[ \t]*([0-9]+)\.[ \t]*([^(]*?)[ \t]*\((.*)\)[^)]*$', 3), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS latin
  FROM lines
  WHERE regexp_matches(line, '^[ \t]*([0-9]+)\.[ \t]*([^(]*?)[ \t]*\((.*)\)[^)]*$')),
firsts AS (
  SELECT doc_id, num, arg_min(name, (page, pos)) AS name, arg_min(latin, (page, pos)) AS latin,
         min(page) AS start
  FROM heads WHERE num IS NOT NULL GROUP BY doc_id, num),
starts AS (SELECT DISTINCT doc_id, start FROM firsts),
nexts AS (SELECT doc_id, start, lead(start) OVER (PARTITION BY doc_id ORDER BY start) AS nxt FROM starts),
last_page AS (
  SELECT d.doc_id, greatest(max(p.page), any_value(d.n_pages)) AS last
  FROM source_docs d JOIN doc_pages p USING (doc_id) GROUP BY d.doc_id)
SELECT f.doc_id, f.num, f.name, f.latin, f.start,
       CAST(coalesce(n.nxt - 1, l.last, f.start) AS INTEGER) AS "end"
FROM firsts f JOIN nexts n USING (doc_id, start) LEFT JOIN last_page l USING (doc_id)
