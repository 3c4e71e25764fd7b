WITH
-- include: target
x AS (SELECT 1)
SELECT id, import_guid FROM bat_nights WHERE import_guid = (SELECT guid FROM target)
