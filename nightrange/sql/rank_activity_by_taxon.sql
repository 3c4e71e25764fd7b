WITH
-- include: summed
, keyed AS (
    SELECT s.id, s.passes_summed, coalesce(s.external_key, t.external_key) AS taxon_key
    FROM summed s LEFT JOIN taxa t ON t.id = s.taxa_taxon_list_id
), ranked AS (
    SELECT id, taxon_key, count(*) OVER (PARTITION BY taxon_key) AS n,
           (SELECT count(*) FROM keyed k2
             WHERE k2.taxon_key IS NOT DISTINCT FROM k1.taxon_key
               AND (k1.passes_summed IS NULL AND k2.passes_summed IS NOT NULL
                    OR k2.passes_summed < k1.passes_summed)) AS lower
    FROM keyed k1
)
SELECT id, taxon_key,
       CASE WHEN n = 1 THEN 0.0 ELSE lower::DOUBLE / (n - 1) END AS fraction,
       CAST(CASE WHEN n = 1 THEN 0 ELSE round_even(100.0 * lower / (n - 1), 0) END AS INT) AS percentile
FROM ranked
