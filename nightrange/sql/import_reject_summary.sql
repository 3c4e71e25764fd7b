WITH
-- include: night_lines
SELECT import_guid, reason, CAST(count(*) AS BIGINT) AS lines FROM (
    SELECT import_guid, line_no, unnest(CASE WHEN len(errors) = 0 THEN ['accepted'] ELSE errors END) AS reason
    FROM reasons) x
GROUP BY import_guid, reason
