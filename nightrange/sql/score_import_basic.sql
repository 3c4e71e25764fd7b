WITH
-- include: summed
, target AS (
    SELECT import_guid AS guid FROM bat_nights WHERE import_guid IS NOT NULL ORDER BY id LIMIT 1
), prof AS (
    SELECT min(dayofyear(date_start)) AS doy_from, max(dayofyear(date_start)) AS doy_to,
           avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN easting END) AS x,
           avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN northing END) AS y,
           list(DISTINCT pass_definition_id) AS pds
    FROM bat_nights WHERE import_guid = (SELECT guid FROM target)
), cohort AS (
    SELECT s.* FROM summed s, prof
    WHERE s.easting IS NOT NULL AND s.northing IS NOT NULL
      AND (CAST(s.easting AS DOUBLE) - prof.x) * (CAST(s.easting AS DOUBLE) - prof.x)
        + (CAST(s.northing AS DOUBLE) - prof.y) * (CAST(s.northing AS DOUBLE) - prof.y) < 100000.0 * 100000.0
      AND s.day_of_year BETWEEN prof.doy_from - 30 AND prof.doy_to + 30
      AND list_contains(prof.pds, s.pass_definition_id)
), deduped AS (
    SELECT pass_definition_id, detector_make_id, detector_model, detector_height_m, roost_within_25m,
           activity_elevated_by_roost, roost_species, linear_feature_adjacent_id, linear_feature_25m_id,
           anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, temperature_c, rainfall_id,
           wind_speed_mph, location_name, entered_sref, entered_sref_system, easting, northing, date_start,
           taxa_taxon_list_id, autogenerated, method_of_classification, analysis_software_used, site_name,
           import_guid, max(passes_summed) AS passes_summed
    FROM cohort GROUP BY ALL
), ranked AS (
    SELECT d.*, count(*) OVER () AS n,
           (SELECT count(*) FROM deduped d2 WHERE d.passes_summed IS NULL AND d2.passes_summed IS NOT NULL
                                              OR d2.passes_summed < d.passes_summed) AS lower
    FROM deduped d
)
SELECT * EXCLUDE (n, lower, passes_summed),
       CAST(passes_summed AS BIGINT) AS passes_summed,
       CAST(CASE WHEN n = 1 THEN 0 ELSE round_even(100.0 * lower / (n - 1), 0) END AS INT) AS percentile,
       CASE WHEN n = 1 OR 100 * lower < 20 * (n - 1) THEN 'low'
            WHEN 100 * lower < 40 * (n - 1) THEN 'low/medium'
            WHEN 100 * lower < 60 * (n - 1) THEN 'medium'
            WHEN 100 * lower < 80 * (n - 1) THEN 'medium/high'
            ELSE 'high' END AS band
FROM ranked WHERE import_guid = (SELECT guid FROM target)
