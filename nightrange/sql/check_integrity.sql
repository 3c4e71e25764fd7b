WITH refs AS (
    SELECT 'bat_nights' AS table_name, id AS row_id, c.column_name, c.ref, c.target
    FROM bat_nights, LATERAL (VALUES
        ('taxa_taxon_list_id', taxa_taxon_list_id, 'taxa'), ('pass_definition_id', pass_definition_id, 'terms'),
        ('detector_make_id', detector_make_id, 'terms'), ('linear_feature_adjacent_id', linear_feature_adjacent_id, 'terms'),
        ('linear_feature_25m_id', linear_feature_25m_id, 'terms'),
        ('anthropogenic_feature_adjacent_id', anthropogenic_feature_adjacent_id, 'terms'),
        ('anthropogenic_feature_25m_id', anthropogenic_feature_25m_id, 'terms'), ('rainfall_id', rainfall_id, 'terms'),
        ('created_by_id', created_by_id, 'users'), ('updated_by_id', updated_by_id, 'users')
    ) c(column_name, ref, target)
    UNION ALL
    SELECT 'bat_passes', id, c.column_name, c.ref, c.target
    FROM bat_passes, LATERAL (VALUES
        ('taxa_taxon_list_id', taxa_taxon_list_id, 'taxa'), ('pass_definition_id', pass_definition_id, 'terms'),
        ('detector_make_id', detector_make_id, 'terms'), ('linear_feature_adjacent_id', linear_feature_adjacent_id, 'terms'),
        ('linear_feature_25m_id', linear_feature_25m_id, 'terms'),
        ('anthropogenic_feature_adjacent_id', anthropogenic_feature_adjacent_id, 'terms'),
        ('anthropogenic_feature_25m_id', anthropogenic_feature_25m_id, 'terms'), ('rainfall_id', rainfall_id, 'terms'),
        ('created_by_id', created_by_id, 'users'), ('updated_by_id', updated_by_id, 'users'),
        ('night_id', night_id, 'bat_nights')
    ) c(column_name, ref, target)
)
SELECT DISTINCT table_name, row_id, column_name, 'missing_ref' AS kind FROM refs r
WHERE ref IS NOT NULL AND NOT (
       (target = 'taxa' AND EXISTS (SELECT 1 FROM taxa WHERE id = r.ref))
    OR (target = 'terms' AND EXISTS (SELECT 1 FROM terms WHERE id = r.ref))
    OR (target = 'users' AND EXISTS (SELECT 1 FROM users WHERE id = r.ref))
    OR (target = 'bat_nights' AND EXISTS (SELECT 1 FROM bat_nights WHERE id = r.ref)))
UNION
SELECT 'bat_nights', id, 'id', 'dup_id' FROM bat_nights GROUP BY id HAVING count(*) > 1
UNION
SELECT 'bat_passes', id, 'id', 'dup_id' FROM bat_passes GROUP BY id HAVING count(*) > 1
