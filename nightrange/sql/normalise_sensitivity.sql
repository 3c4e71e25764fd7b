SELECT import_guid, line_no,
       CASE k WHEN 'open' THEN 1 WHEN 'shared' THEN 1 WHEN '10kmbuffer' THEN 2 WHEN 'sensitive' THEN 3
              ELSE CASE WHEN regexp_matches(k, '^[+-]?[0-9]+$') THEN TRY_CAST(k AS INT) END END AS sensitivity
FROM (SELECT DISTINCT import_guid, line_no, lower(regexp_replace(sensitivity, '\s', '', 'g')) AS k FROM night_uploads) x
