-- The catalogue table as stored after a load: every row and value unchanged.
SELECT * FROM catalogue
