lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY import_guid, line_no ORDER BY import_guid) AS rn
        FROM night_uploads) x WHERE rn = 1
), names AS (
    SELECT lower(taxon) AS name, id, preferred FROM taxa WHERE taxon_list_id = 1
    UNION ALL SELECT lower(default_common_name), id, preferred FROM taxa
    WHERE taxon_list_id = 1 AND default_common_name IS NOT NULL
), best AS (
    SELECT name, arg_min(id, (CASE WHEN preferred THEN 0 ELSE 1 END, id)) AS id FROM names
    WHERE trim(name) <> '' GROUP BY name
), typed AS (
    SELECT l.import_guid, l.line_no,
        b.id AS taxa_id,
        nullif(trim(l.location), '') AS loc,
        upper(nullif(trim(l.spatial_reference_system), '')) AS sys,
        CASE WHEN nullif(trim(l.sensitivity), '') IS NULL THEN 1
             ELSE CASE lower(regexp_replace(l.sensitivity, '\s', '', 'g'))
                 WHEN 'open' THEN 1 WHEN 'shared' THEN 1 WHEN '10kmbuffer' THEN 2 WHEN 'sensitive' THEN 3
                 ELSE CASE WHEN regexp_matches(lower(regexp_replace(l.sensitivity, '\s', '', 'g')), '^[+-]?[0-9]+$')
                           THEN TRY_CAST(lower(regexp_replace(l.sensitivity, '\s', '', 'g')) AS INT) END END
        END AS sens,
        CASE WHEN regexp_matches(trim(l.date), '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})$') THEN
                 TRY_CAST(try_strptime(CASE WHEN length(split_part(trim(l.date), '/', 3)) = 2
                     THEN split_part(trim(l.date), '/', 1) || '/' || split_part(trim(l.date), '/', 2) || '/20'
                          || split_part(trim(l.date), '/', 3)
                     ELSE trim(l.date) END, '%d/%m/%Y') AS DATE)
             WHEN regexp_matches(trim(l.date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
                 TRY_CAST(try_strptime(trim(l.date), '%Y-%m-%d') AS DATE) END AS d,
        CASE WHEN regexp_matches(trim(l.passes_per_night), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(l.passes_per_night) AS BIGINT) END AS passes,
        (SELECT id FROM terms WHERE vocabulary = 'pass_definition' AND lower(term) = lower(trim(l.definition_of_pass))) AS pd,
        (SELECT id FROM terms WHERE vocabulary = 'detector_make' AND lower(term) = lower(trim(l.detector_make))) AS mk,
        nullif(trim(l.detector_model), '') AS model,
        (nullif(trim(l.linear_feature_adjacent), '') IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE vocabulary = 'linear_feature' AND lower(term) = lower(trim(l.linear_feature_adjacent))))
        OR (nullif(trim(l.linear_feature_25m), '') IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE vocabulary = 'linear_feature' AND lower(term) = lower(trim(l.linear_feature_25m))))
        OR (nullif(trim(l.anthropogenic_feature_adjacent), '') IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE vocabulary = 'anthropogenic_feature' AND lower(term) = lower(trim(l.anthropogenic_feature_adjacent))))
        OR (nullif(trim(l.anthropogenic_feature_25m), '') IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE vocabulary = 'anthropogenic_feature' AND lower(term) = lower(trim(l.anthropogenic_feature_25m))))
        OR (nullif(trim(l.rainfall), '') IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE vocabulary = 'rainfall' AND lower(term) = lower(trim(l.rainfall))))
            AS other_term_bad,
        nullif(trim(l.sunset_temp_c), '') IS NOT NULL
            AND coalesce(TRY_CAST(trim(l.sunset_temp_c) AS DECIMAL(12,4)) > 45
                         OR TRY_CAST(TRY_CAST(trim(l.sunset_temp_c) AS DECIMAL(12,4)) AS DECIMAL(4,2)) IS NULL, true) AS temp_bad,
        nullif(trim(l.sunset_wind_mph), '') IS NOT NULL
            AND NOT coalesce(regexp_matches(trim(l.sunset_wind_mph), '^[+-]?[0-9]+$') AND TRY_CAST(trim(l.sunset_wind_mph) AS INT) IS NOT NULL, false) AS wind_bad,
        coalesce(lower(nullif(trim(l.within_25m_of_roost), '')), 'no') NOT IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')
            OR coalesce(lower(nullif(trim(l.activity_elevated_by_roost), '')), 'no') NOT IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')
            AS bool_bad
    FROM lines l LEFT JOIN best b ON b.name = lower(trim(l.species))
), reasons AS (
    SELECT import_guid, line_no, list_sort(list_filter([
        CASE WHEN taxa_id IS NULL THEN 'species' END,
        CASE WHEN loc IS NULL THEN 'location' END,
        CASE WHEN sys IS NULL OR sys NOT IN ('OSGB', '4326') THEN 'system' END,
        CASE WHEN sens IS NULL OR sens NOT BETWEEN 1 AND 3 THEN 'sensitivity' END,
        CASE WHEN d IS NULL THEN 'date' END,
        CASE WHEN passes IS NULL THEN 'passes' END,
        CASE WHEN pd IS NULL OR mk IS NULL OR model IS NULL OR other_term_bad THEN 'term' END,
        CASE WHEN temp_bad THEN 'temperature' END,
        CASE WHEN wind_bad THEN 'wind' END,
        CASE WHEN bool_bad THEN 'boolean' END], lambda x: x IS NOT NULL)) AS errors
    FROM typed
)
