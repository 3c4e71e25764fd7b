WITH
-- include: summed
, keyed AS (
    SELECT s.pass_definition_id, s.passes_summed, coalesce(s.external_key, t.external_key) AS taxon_key
    FROM summed s LEFT JOIN taxa t ON t.id = s.taxa_taxon_list_id
)
SELECT p.probe_id,
       CAST(count(k.taxon_key) AS BIGINT) AS n,
       CAST(CASE WHEN count(k.taxon_key) = 0 THEN NULL
            ELSE round_even(100.0 * count(*) FILTER (WHERE k.passes_summed < p.passes) / count(k.taxon_key), 0)
            END AS INT) AS percentile
FROM probes p
LEFT JOIN keyed k ON k.taxon_key = p.external_key AND k.pass_definition_id = p.pass_definition_id
GROUP BY p.probe_id
