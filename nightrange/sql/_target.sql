target AS (
    SELECT import_guid AS guid FROM bat_nights WHERE import_guid IS NOT NULL ORDER BY id LIMIT 1
),
