WITH
-- include: summed
, ranked AS (
    SELECT id, passes_summed AS v, count(*) OVER () AS n,
           (SELECT count(*) FROM summed s2
             WHERE s1.passes_summed IS NULL AND s2.passes_summed IS NOT NULL
                OR s2.passes_summed < s1.passes_summed) AS lower
    FROM summed s1
)
SELECT id,
       CASE WHEN n = 1 THEN 0.0 ELSE lower::DOUBLE / (n - 1) END AS fraction,
       CAST(CASE WHEN n = 1 THEN 0 ELSE round_even(100.0 * lower / (n - 1), 0) END AS INT) AS percentile
FROM ranked
