lineage AS (
    SELECT t.id,
           p.id AS taxon,
           par.id AS parent,
           gp.id AS grandparent
    FROM taxa t
    JOIN taxa p ON p.taxon_meaning_id = t.taxon_meaning_id AND p.taxon_list_id = t.taxon_list_id AND p.preferred
    LEFT JOIN taxa par ON par.id = p.parent_id AND par.preferred
    LEFT JOIN taxa gp ON gp.id = par.parent_id AND gp.preferred
),
