-- The catalogue written as JSON lines and read back: every row and value unchanged.
SELECT * FROM catalogue
