-- Records per document section of the two document feeds, top 30 per feed.
WITH s AS (
  SELECT feed,
         CASE WHEN feed = 'kephis_2025'
                THEN list_filter(entries, lambda e: e.key = '_section')[1].value
              ELSE list_filter(entries, lambda e: e.key = '_crop_section')[1].value END AS section
  FROM feed_entries
  WHERE feed IN ('kephis_2025', 'ghana_2019')),
c AS (
  SELECT feed, section, count(*) AS n FROM s
  WHERE feed = 'kephis_2025' OR section IS NOT NULL
  GROUP BY feed, section)
SELECT feed, section, n FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY n DESC, section ASC NULLS FIRST) AS r FROM c)
WHERE r <= 30
