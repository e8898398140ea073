-- Varieties of a crop, followed from name to name through their aliases.
WITH RECURSIVE named AS (
  SELECT *, regexp_replace(upper(variety_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
  FROM catalogue WHERE regexp_replace(upper(variety_name), '[^\p{L}\p{Nd}]', '', 'g') <> ''),
aliases AS (
  SELECT DISTINCT crop, name, regexp_replace(upper(unnest(string_split(variety_aliases, ';'))), '[^\p{L}\p{Nd}]', '', 'g') AS alias
  FROM named),
links AS (
  SELECT a.crop, a.name, a.alias FROM aliases a SEMI JOIN named n ON a.crop = n.crop AND a.alias = n.name
  UNION SELECT a.crop, a.alias, a.name FROM aliases a SEMI JOIN named n ON a.crop = n.crop AND a.alias = n.name),
reach AS (
  SELECT DISTINCT crop, name, name AS other FROM named
  UNION SELECT r.crop, r.name, l.alias FROM reach r JOIN links l ON r.crop = l.crop AND r.other = l.name),
least AS (SELECT crop, name, min(other) AS variety FROM reach GROUP BY crop, name)
SELECT n.crop, l.variety, list_sort(list(DISTINCT n.name)) AS names,
       coalesce(list_sort(list(DISTINCT n.country_iso3) FILTER (n.country_iso3 IS NOT NULL)), []) AS countries,
       list_sort(list(DISTINCT n.source)) AS sources, count(*) AS n_records, min(n.year_release) AS first_year
FROM named n JOIN least l ON n.crop = l.crop AND n.name = l.name
GROUP BY n.crop, l.variety
