-- Rows without an inferred country or review flag that are not closed or withdrawn.
SELECT * FROM catalogue
WHERE country_inferred IS NOT TRUE
  AND (review_flags IS NULL OR review_flags = '')
  AND (release_status IS NULL OR release_status NOT IN ('closed', 'withdrawn'))
