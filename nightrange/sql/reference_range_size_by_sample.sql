SELECT external_key, CAST(count(*) AS BIGINT) AS size FROM (
    SELECT DISTINCT external_key, pass_definition_id, detector_make_id, coalesce(detector_model, ''), detector_height_m,
           roost_within_25m, activity_elevated_by_roost, coalesce(roost_species, ''), linear_feature_adjacent_id,
           linear_feature_25m_id, anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, temperature_c,
           rainfall_id, wind_speed_mph, coalesce(location_name, ''), coalesce(entered_sref, ''),
           coalesce(entered_sref_system, ''), easting, northing, date_start, taxa_taxon_list_id, autogenerated
    FROM bat_nights WHERE external_key IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
) d GROUP BY external_key
