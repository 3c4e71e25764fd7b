WITH
-- include: summed
, ranked AS (
    SELECT id, date_start, taxa_taxon_list_id, passes_summed, autogenerated, count(*) OVER () AS n,
           (SELECT count(*) FROM summed s2
             WHERE s1.passes_summed IS NULL AND s2.passes_summed IS NOT NULL
                OR s2.passes_summed < s1.passes_summed) AS lower
    FROM summed s1
)
SELECT r.id, r.date_start AS night, t.preferred_taxon AS species, CAST(r.passes_summed AS BIGINT) AS passes_summed,
       CAST(CASE WHEN n = 1 THEN 0 ELSE round_even(100.0 * lower / (n - 1), 0) END AS INT) AS percentile,
       r.autogenerated
FROM ranked r LEFT JOIN taxa t ON t.id = r.taxa_taxon_list_id
WHERE r.id % 100 = 0
