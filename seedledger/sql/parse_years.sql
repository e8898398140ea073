-- Release and registration years: the first 19xx or 20xx number standing alone
-- (no letter, digit or underscore right before or after it).
SELECT answer_id,
       year_of_release AS release_text,
       CAST(nullif(regexp_extract(' ' || year_of_release || ' ',
                                  '(?:^|[^\pL\pN_])((?:19|20)[0-9]{2})(?:[^\pL\pN_]|$)', 1), '') AS INTEGER)
         AS year_release,
       year_of_registration AS registration_text,
       CAST(nullif(regexp_extract(' ' || year_of_registration || ' ',
                                  '(?:^|[^\pL\pN_])((?:19|20)[0-9]{2})(?:[^\pL\pN_]|$)', 1), '') AS INTEGER)
         AS year_registration
FROM wiews_feed
