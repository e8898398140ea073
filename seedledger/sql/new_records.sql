-- Current rows whose (source, record id) is absent from the previous build.
SELECT c.*
FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM catalogue_prev p
                  WHERE p.source = c.source AND p.source_record_id = c.source_record_id)
