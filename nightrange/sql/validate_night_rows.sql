WITH
-- include: night_lines
SELECT import_guid, line_no, len(errors) = 0 AS valid, errors FROM reasons
