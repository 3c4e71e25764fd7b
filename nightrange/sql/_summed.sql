-- include: lineage
fam AS (
    SELECT b.*, l.taxon, l.parent, l.grandparent,
           (b.easting IS NOT NULL AND b.northing IS NOT NULL AND b.import_guid IS NOT NULL) AS matchable,
           coalesce(CAST(b.detector_height_m AS DECIMAL(6,2)), 0) AS f_h,
           coalesce(CAST(b.temperature_c AS DECIMAL(6,2)), -100) AS f_t,
           coalesce(b.detector_model, '') AS f_model,
           coalesce(b.roost_species, '') AS f_rs,
           coalesce(b.notes, '') AS f_notes,
           coalesce(b.pass_definition_id, -1) AS f_pd, coalesce(b.detector_make_id, -1) AS f_mk,
           coalesce(b.linear_feature_adjacent_id, -1) AS f_la, coalesce(b.linear_feature_25m_id, -1) AS f_l25,
           coalesce(b.anthropogenic_feature_adjacent_id, -1) AS f_aa,
           coalesce(b.anthropogenic_feature_25m_id, -1) AS f_a25,
           coalesce(b.rainfall_id, -1) AS f_rf, coalesce(b.wind_speed_mph, -1) AS f_w,
           coalesce(CAST(b.roost_within_25m AS INT), -1) AS f_r25,
           coalesce(CAST(b.activity_elevated_by_roost AS INT), -1) AS f_ae
    FROM bat_nights b LEFT JOIN lineage l ON l.id = b.taxa_taxon_list_id
),
summed AS (
    SELECT a.*, a.passes + coalesce((
        SELECT sum(c.passes) FROM fam c
        WHERE a.matchable AND c.matchable AND a.taxon IS NOT NULL
          AND (c.parent = a.taxon OR c.grandparent = a.taxon)
          AND c.easting = a.easting AND c.northing = a.northing AND c.date_start = a.date_start
          AND c.import_guid = a.import_guid AND c.f_notes = a.f_notes
          AND c.f_h = a.f_h AND c.f_t = a.f_t AND c.f_model = a.f_model AND c.f_rs = a.f_rs
          AND c.f_pd = a.f_pd AND c.f_mk = a.f_mk AND c.f_la = a.f_la AND c.f_l25 = a.f_l25
          AND c.f_aa = a.f_aa AND c.f_a25 = a.f_a25 AND c.f_rf = a.f_rf AND c.f_w = a.f_w
          AND c.f_r25 = a.f_r25 AND c.f_ae = a.f_ae
    ), 0) AS passes_summed
    FROM fam a
)
