SELECT p.id, coalesce(p.external_key, t.external_key) AS external_key
FROM bat_passes p LEFT JOIN taxa t ON t.id = p.taxa_taxon_list_id
