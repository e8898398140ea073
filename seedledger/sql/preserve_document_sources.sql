-- The previous build's rows of the four document sources.
SELECT * FROM catalogue_prev WHERE source IN ('nacgrab', 'ecowas', 'ghana_2019', 'kephis_2025')
