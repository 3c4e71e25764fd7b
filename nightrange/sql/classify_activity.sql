WITH
-- include: summed
, ranked AS (
    SELECT id, count(*) OVER () AS n,
           (SELECT count(*) FROM summed s2
             WHERE s1.passes_summed IS NULL AND s2.passes_summed IS NOT NULL
                OR s2.passes_summed < s1.passes_summed) AS lower
    FROM summed s1
)
SELECT id,
       CASE WHEN n = 1 OR 100 * lower < 20 * (n - 1) THEN 'low'
            WHEN 100 * lower < 40 * (n - 1) THEN 'low/medium'
            WHEN 100 * lower < 60 * (n - 1) THEN 'medium'
            WHEN 100 * lower < 80 * (n - 1) THEN 'medium/high'
            ELSE 'high' END AS band
FROM ranked
