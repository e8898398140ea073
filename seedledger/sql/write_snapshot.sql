-- The catalogue's 2026-12-31 snapshot read back.
SELECT *, '2026-12-31' AS snapshot_date FROM catalogue
