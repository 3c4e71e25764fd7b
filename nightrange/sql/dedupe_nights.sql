WITH
-- include: summed
SELECT pass_definition_id, detector_make_id, detector_model, detector_height_m, roost_within_25m,
       activity_elevated_by_roost, roost_species, linear_feature_adjacent_id, linear_feature_25m_id,
       anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, temperature_c, rainfall_id,
       wind_speed_mph, location_name, entered_sref, entered_sref_system, easting, northing, date_start,
       taxa_taxon_list_id, autogenerated, method_of_classification, analysis_software_used, site_name,
       import_guid, CAST(max(passes_summed) AS BIGINT) AS passes_summed
FROM summed
GROUP BY ALL
