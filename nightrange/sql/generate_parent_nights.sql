WITH
-- include: lineage
src AS (
    SELECT b.*, l.parent, l.grandparent,
           (b.easting IS NOT NULL AND b.northing IS NOT NULL AND b.import_guid IS NOT NULL) AS matchable
    FROM bat_nights b JOIN lineage l ON l.id = b.taxa_taxon_list_id
    WHERE NOT b.autogenerated
), cand AS (
    SELECT s.*, p AS pid FROM src s, unnest([s.parent, s.grandparent]) AS u(p) WHERE p IS NOT NULL
), withkey AS (
    SELECT c.*, t.external_key AS pkey FROM cand c JOIN taxa t ON t.id = c.pid
)
SELECT DISTINCT w.pid AS taxa_taxon_list_id, w.pkey AS external_key, w.entered_sref, w.entered_sref_system,
       w.easting, w.northing, w.sensitivity, w.date_start, w.day_of_year, w.pass_definition_id,
       w.detector_make_id, w.detector_model, w.detector_height_m, w.roost_within_25m,
       w.activity_elevated_by_roost, w.roost_species, w.linear_feature_adjacent_id, w.linear_feature_25m_id,
       w.anthropogenic_feature_adjacent_id, w.anthropogenic_feature_25m_id, w.temperature_c, w.rainfall_id,
       w.wind_speed_mph, w.notes, w.import_guid, CAST(0 AS BIGINT) AS passes, CAST(1 AS BIGINT) AS created_by_id,
       true AS autogenerated
FROM withkey w
WHERE NOT (w.matchable AND EXISTS (
    SELECT 1 FROM bat_nights e
    WHERE e.external_key = w.pkey
      AND e.easting = w.easting AND e.northing = w.northing AND e.date_start = w.date_start
      AND e.import_guid = w.import_guid AND coalesce(e.notes, '') = coalesce(w.notes, '')
      AND coalesce(CAST(e.detector_height_m AS DECIMAL(6,2)), 0) = coalesce(CAST(w.detector_height_m AS DECIMAL(6,2)), 0)
      AND coalesce(CAST(e.temperature_c AS DECIMAL(6,2)), -100) = coalesce(CAST(w.temperature_c AS DECIMAL(6,2)), -100)
      AND coalesce(e.detector_model, '') = coalesce(w.detector_model, '')
      AND coalesce(e.roost_species, '') = coalesce(w.roost_species, '')
      AND coalesce(e.pass_definition_id, -1) = coalesce(w.pass_definition_id, -1)
      AND coalesce(e.detector_make_id, -1) = coalesce(w.detector_make_id, -1)
      AND coalesce(e.linear_feature_adjacent_id, -1) = coalesce(w.linear_feature_adjacent_id, -1)
      AND coalesce(e.linear_feature_25m_id, -1) = coalesce(w.linear_feature_25m_id, -1)
      AND coalesce(e.anthropogenic_feature_adjacent_id, -1) = coalesce(w.anthropogenic_feature_adjacent_id, -1)
      AND coalesce(e.anthropogenic_feature_25m_id, -1) = coalesce(w.anthropogenic_feature_25m_id, -1)
      AND coalesce(e.rainfall_id, -1) = coalesce(w.rainfall_id, -1)
      AND coalesce(e.wind_speed_mph, -1) = coalesce(w.wind_speed_mph, -1)
      AND coalesce(CAST(e.roost_within_25m AS INT), -1) = coalesce(CAST(w.roost_within_25m AS INT), -1)
      AND coalesce(CAST(e.activity_elevated_by_roost AS INT), -1) = coalesce(CAST(w.activity_elevated_by_roost AS INT), -1)))
