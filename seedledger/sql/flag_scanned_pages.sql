-- Pages whose text length over page width is below 0.5.
SELECT doc_id, page, CAST(coalesce(length(text), 0) AS INTEGER) AS n_chars, width,
       coalesce(length(text), 0) / width AS ratio
FROM doc_pages
WHERE width IS NOT NULL AND width <> 0 AND coalesce(length(text), 0) / width < 0.5
