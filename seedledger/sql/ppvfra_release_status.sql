-- Release status per raw application phrase (exact, case-sensitive match).
SELECT "PresentStatus" AS raw_status,
       CASE WHEN "PresentStatus" IS NULL OR "PresentStatus" = '' THEN 'unknown'
            WHEN "PresentStatus" = 'Registration Certificate Issued' THEN 'registered'
            WHEN "PresentStatus" = 'Application Withdrawn' THEN 'withdrawn'
            WHEN "PresentStatus" = 'Application Closed' THEN 'closed'
            ELSE 'candidate' END AS release_status,
       count(*) AS n_rows
FROM ppvfra_feed
GROUP BY "PresentStatus"
