-- The catalogue table as stored after publishing by column name: every row and value unchanged.
SELECT * FROM catalogue
