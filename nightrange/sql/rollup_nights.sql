SELECT taxa_taxon_list_id, external_key, lat, lon, sensitivity, night, detector_identity, group_id,
       created_by_id, updated_by_id, import_guid, pass_definition_id, detector_make_id, detector_model,
       detector_height_m, roost_within_25m, activity_elevated_by_roost, roost_species, linear_feature_adjacent_id,
       linear_feature_25m_id, anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, temperature_c,
       rainfall_id, wind_speed_mph, method_of_classification, analysis_software_used, site_name,
       CAST(sum(number_of_bats) AS BIGINT) AS passes, dayofyear(night) AS day_of_year,
       any_value(sref) AS entered_sref, detector_identity AS location_name
FROM (
    SELECT *,
-- include: night
        AS night,
-- include: latlon
        AS sref
    FROM bat_passes
    WHERE NOT coalesce(processed, false) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
) x
GROUP BY ALL
