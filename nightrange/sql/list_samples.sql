WITH
-- include: gridref
x AS (SELECT 1)
SELECT grid_ref, date_start, location_name, CAST(count(DISTINCT (
        coalesce(CAST(pass_definition_id AS VARCHAR), ''), coalesce(CAST(detector_make_id AS VARCHAR), ''),
        coalesce(detector_model, ''), coalesce(CAST(detector_height_m AS VARCHAR), ''),
        coalesce(CAST(roost_within_25m AS VARCHAR), ''), coalesce(CAST(activity_elevated_by_roost AS VARCHAR), ''),
        coalesce(roost_species, ''), coalesce(CAST(linear_feature_adjacent_id AS VARCHAR), ''),
        coalesce(CAST(linear_feature_25m_id AS VARCHAR), ''), coalesce(CAST(anthropogenic_feature_adjacent_id AS VARCHAR), ''),
        coalesce(CAST(anthropogenic_feature_25m_id AS VARCHAR), ''), coalesce(CAST(temperature_c AS VARCHAR), ''),
        coalesce(CAST(rainfall_id AS VARCHAR), ''), coalesce(CAST(wind_speed_mph AS VARCHAR), ''),
        coalesce(location_name, ''), coalesce(entered_sref, ''), coalesce(entered_sref_system, ''),
        CAST(date_start AS VARCHAR), coalesce(external_key, ''))) AS BIGINT) AS records
FROM gridded WHERE NOT autogenerated AND external_key IS NOT NULL
GROUP BY grid_ref, date_start, location_name
