SELECT import_guid, line_no, d AS date_start, dayofyear(d) AS day_of_year FROM (
    SELECT DISTINCT import_guid, line_no,
        CASE WHEN regexp_matches(trim(date), '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2})$') THEN
                 TRY_CAST(try_strptime(
                     CASE WHEN length(split_part(trim(date), '/', 3)) = 2
                          THEN split_part(trim(date), '/', 1) || '/' || split_part(trim(date), '/', 2) || '/20' || split_part(trim(date), '/', 3)
                          ELSE trim(date) END, '%d/%m/%Y') AS DATE)
             WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
                 TRY_CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
        END AS d
    FROM night_uploads
) x
