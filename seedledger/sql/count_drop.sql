-- Row counts per source in the previous and current build.
WITH p AS (SELECT source, count(*) AS n FROM catalogue_prev GROUP BY source),
     c AS (SELECT source, count(*) AS n FROM catalogue GROUP BY source)
SELECT coalesce(p.source, c.source) AS source,
       coalesce(p.n, 0) AS prev_rows, coalesce(c.n, 0) AS curr_rows,
       coalesce(c.n, 0) - coalesce(p.n, 0) AS change,
       coalesce(c.n, 0) < coalesce(p.n, 0) AS dropped,
       coalesce(c.n, 0) = 0 AND coalesce(p.n, 0) > 0 AS vanished
FROM p FULL OUTER JOIN c ON p.source = c.source
