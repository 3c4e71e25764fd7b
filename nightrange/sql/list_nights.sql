SELECT n.id, t.default_common_name AS common_name, t.preferred_taxon AS latin_name, n.location_name,
       n.entered_sref AS sref,
       CASE n.sensitivity WHEN 1 THEN 'open' WHEN 2 THEN '10km blur' WHEN 3 THEN 'private' END AS sensitivity,
       n.date_start AS date, n.passes, pd.term AS pass_definition, mk.term AS detector_make, n.detector_model,
       n.detector_height_m, n.roost_within_25m, n.activity_elevated_by_roost, n.roost_species,
       la.term AS linear_feature_adjacent, l25.term AS linear_feature_25m,
       aa.term AS anthropogenic_feature_adjacent, a25.term AS anthropogenic_feature_25m, n.temperature_c,
       rf.term AS rainfall, n.wind_speed_mph, n.notes, n.occurrence_id AS warehouse_occurrence_id, n.created_on,
       p.surname || ', ' || p.first_name AS creator, n.import_guid AS import_unique_id
FROM bat_nights n
JOIN taxa t ON t.id = n.taxa_taxon_list_id
JOIN terms pd ON pd.id = n.pass_definition_id
JOIN users u ON u.id = n.created_by_id
JOIN people p ON p.id = u.person_id
LEFT JOIN terms mk ON mk.id = n.detector_make_id
LEFT JOIN terms la ON la.id = n.linear_feature_adjacent_id
LEFT JOIN terms l25 ON l25.id = n.linear_feature_25m_id
LEFT JOIN terms aa ON aa.id = n.anthropogenic_feature_adjacent_id
LEFT JOIN terms a25 ON a25.id = n.anthropogenic_feature_25m_id
LEFT JOIN terms rf ON rf.id = n.rainfall_id
