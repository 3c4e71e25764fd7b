WITH
-- include: summed
, g AS (
    SELECT s.*,
        CASE WHEN upper(trim(entered_sref_system)) = 'OSGB' THEN replace(entered_sref, ' ', '')
             WHEN easting IS NULL OR northing IS NULL OR easting < 0 OR easting >= 700000
                  OR northing < 0 OR northing >= 1300000 THEN NULL
             ELSE substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                         CAST((19 - northing // 100000) - ((19 - northing // 100000) % 5) + (easting // 100000 + 10) // 5 AS INT) + 1, 1)
               || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                         CAST(((19 - northing // 100000) * 5) % 25 + (easting // 100000) % 5 AS INT) + 1, 1)
               || lpad(CAST(easting % 100000 AS VARCHAR), 5, '0') || lpad(CAST(northing % 100000 AS VARCHAR), 5, '0')
        END AS grid_ref,
        coalesce(location_name, '') AS loc_key
    FROM summed s
), target AS (
    SELECT grid_ref, date_start, loc_key FROM g WHERE grid_ref IS NOT NULL ORDER BY id LIMIT 1
), prof AS (
    SELECT min(dayofyear(g.date_start)) AS doy_from, max(dayofyear(g.date_start)) AS doy_to,
           avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN easting END) AS x,
           avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN northing END) AS y,
           list(DISTINCT pass_definition_id) AS pds
    FROM g JOIN target t ON g.grid_ref = t.grid_ref AND g.date_start = t.date_start AND g.loc_key = t.loc_key
), cohort AS (
    SELECT g.* FROM g, prof
    WHERE g.easting IS NOT NULL AND g.northing IS NOT NULL
      AND (CAST(g.easting AS DOUBLE) - prof.x) * (CAST(g.easting AS DOUBLE) - prof.x)
        + (CAST(g.northing AS DOUBLE) - prof.y) * (CAST(g.northing AS DOUBLE) - prof.y) < 100000.0 * 100000.0
      AND g.day_of_year BETWEEN prof.doy_from - 30 AND prof.doy_to + 30
      AND list_contains(prof.pds, g.pass_definition_id)
), merged AS (
    SELECT pass_definition_id, detector_make_id, detector_model, detector_height_m, roost_within_25m,
           activity_elevated_by_roost, roost_species, linear_feature_adjacent_id, linear_feature_25m_id,
           anthropogenic_feature_adjacent_id, anthropogenic_feature_25m_id, temperature_c, rainfall_id,
           wind_speed_mph, location_name, entered_sref, entered_sref_system, easting, northing, date_start,
           taxa_taxon_list_id, autogenerated, max(grid_ref) AS grid_ref, max(loc_key) AS loc_key,
           max(passes_summed) AS passes_summed
    FROM cohort GROUP BY ALL
), ranked AS (
    SELECT m.*, count(*) OVER () AS n,
           (SELECT count(*) FROM merged m2 WHERE m.passes_summed IS NULL AND m2.passes_summed IS NOT NULL
                                             OR m2.passes_summed < m.passes_summed) AS lower
    FROM merged m
)
SELECT r.* EXCLUDE (n, lower, passes_summed, grid_ref, loc_key),
       CAST(r.passes_summed AS BIGINT) AS passes_summed,
       CAST(CASE WHEN n = 1 THEN 0 ELSE round_even(100.0 * lower / (n - 1), 0) END AS INT) AS percentile,
       CASE WHEN n = 1 OR 100 * lower < 20 * (n - 1) THEN 'low'
            WHEN 100 * lower < 40 * (n - 1) THEN 'low/medium'
            WHEN 100 * lower < 60 * (n - 1) THEN 'medium'
            WHEN 100 * lower < 80 * (n - 1) THEN 'medium/high'
            ELSE 'high' END AS band
FROM ranked r JOIN target t ON r.grid_ref = t.grid_ref AND r.date_start = t.date_start AND r.loc_key = t.loc_key
