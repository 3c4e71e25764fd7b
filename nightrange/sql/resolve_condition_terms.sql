WITH words AS (
    SELECT DISTINCT vocabulary, text FROM (
        SELECT 'pass_definition' AS vocabulary, definition_of_pass AS text FROM night_uploads
        UNION ALL SELECT 'detector_make', detector_make FROM night_uploads
        UNION ALL SELECT 'linear_feature', linear_feature_adjacent FROM night_uploads
        UNION ALL SELECT 'linear_feature', linear_feature_25m FROM night_uploads
        UNION ALL SELECT 'anthropogenic_feature', anthropogenic_feature_adjacent FROM night_uploads
        UNION ALL SELECT 'anthropogenic_feature', anthropogenic_feature_25m FROM night_uploads
        UNION ALL SELECT 'rainfall', rainfall FROM night_uploads
    ) x WHERE text IS NOT NULL
)
SELECT w.vocabulary, w.text, t.id AS term_id
FROM words w LEFT JOIN terms t ON t.vocabulary = w.vocabulary AND lower(t.term) = lower(trim(w.text))
