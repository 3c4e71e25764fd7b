WITH names AS (
    SELECT lower(taxon) AS name, id, preferred FROM taxa WHERE taxon_list_id = 1
    UNION ALL
    SELECT lower(default_common_name), id, preferred FROM taxa
    WHERE taxon_list_id = 1 AND default_common_name IS NOT NULL
), best AS (
    SELECT name, arg_min(id, (CASE WHEN preferred THEN 0 ELSE 1 END, id)) AS id FROM names
    WHERE trim(name) <> '' GROUP BY name
)
SELECT s.species, b.id AS taxa_taxon_list_id
FROM (SELECT DISTINCT species FROM night_uploads WHERE species IS NOT NULL) s
LEFT JOIN best b ON b.name = lower(trim(s.species))
