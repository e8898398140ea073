-- Per source: rows, rows with a variety name that is not blank after stripping
-- (Unicode whitespace, no-break spaces included), the share and the 95% gate.
WITH named AS (
  SELECT source,
         variety_name IS NOT NULL AND trim(variety_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> '' AS has_name
  FROM catalogue)
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE has_name) AS n_named,
       (count(*) FILTER (WHERE has_name)) / count(*) AS share,
       (count(*) FILTER (WHERE has_name)) / count(*) >= 0.95 AS passes
FROM named
GROUP BY source
