SELECT n.id, t.preferred_taxon AS latin_name, n.date_start AS date, n.passes
FROM bat_nights n
JOIN taxa t ON t.id = n.taxa_taxon_list_id
JOIN terms pd ON pd.id = n.pass_definition_id
JOIN users u ON u.id = n.created_by_id
JOIN people p ON p.id = u.person_id
