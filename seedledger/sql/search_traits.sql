-- Maize lines for Eastern Africa whose notes mention drought.
SELECT source_record_id, variety_name, year_release, ecology, notes
FROM catalogue
WHERE source = 'cimmyt_maize' AND contains(lower(notes), 'drought')
  AND (ecology = 'Eastern Africa' OR country_name = 'Eastern Africa')
