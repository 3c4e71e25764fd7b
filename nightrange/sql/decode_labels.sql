SELECT n.id, t.preferred_taxon AS species, t.external_key AS species_tvk, pd.term AS pass_definition,
       mk.term AS detector_make, n.detector_model, n.detector_height_m,
       CASE WHEN n.roost_within_25m THEN 'Yes' WHEN NOT n.roost_within_25m THEN 'No' END AS roost_within_25m,
       CASE WHEN n.activity_elevated_by_roost THEN 'Yes' WHEN NOT n.activity_elevated_by_roost THEN 'No' END
           AS activity_elevated_by_roost,
       n.roost_species, la.term AS linear_feature_adjacent, l25.term AS linear_feature_25m,
       aa.term AS anthropogenic_feature_adjacent, a25.term AS anthropogenic_feature_25m, n.temperature_c,
       rf.term AS rainfall, n.wind_speed_mph
FROM bat_nights n
JOIN taxa t ON t.id = n.taxa_taxon_list_id
JOIN terms pd ON pd.id = n.pass_definition_id
LEFT JOIN terms mk ON mk.id = n.detector_make_id
LEFT JOIN terms la ON la.id = n.linear_feature_adjacent_id
LEFT JOIN terms l25 ON l25.id = n.linear_feature_25m_id
LEFT JOIN terms aa ON aa.id = n.anthropogenic_feature_adjacent_id
LEFT JOIN terms a25 ON a25.id = n.anthropogenic_feature_25m_id
LEFT JOIN terms rf ON rf.id = n.rainfall_id
