-- Canonical type code per raw variety-type spelling, with row counts.
WITH t AS (
  SELECT "TypeVariety" AS raw_type, upper(trim("TypeVariety", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS k,
         lower(trim("TypeVariety", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS stripped
  FROM ppvfra_feed)
SELECT raw_type,
       CASE WHEN raw_type IS NULL OR raw_type = '' THEN ''
            WHEN k IN ('HYBRID', 'HYBRIDE') THEN 'hybrid'
            WHEN k = 'OPV' THEN 'opv'
            WHEN k IN ('SELF-POLLINATED', 'AUTOGAME') THEN 'self_pollinated'
            WHEN k IN ('VEG/CLONALLY PROPAGATED', 'VEGCLONALLY-PROPAGATED') THEN 'vegetative'
            WHEN k IN ('LIGNE PURE', 'LIGNÉE', 'LIGNEE') THEN 'lineage'
            WHEN k = 'NEW' THEN 'new'
            WHEN k = 'EXTANT (VCK)' THEN 'extant_vck'
            WHEN k = 'EXTANT (NOTIFIED)' THEN 'extant_notified'
            WHEN k = 'FARMER' THEN 'farmer'
            WHEN k = 'EDV' THEN 'edv'
            ELSE stripped END AS code,
       count(*) AS n_rows
FROM t
GROUP BY raw_type, k, stripped
