SELECT import_guid, count(DISTINCT pass_definition_id) AS pass_definitions,
       count(DISTINCT pass_definition_id) = 1 AS scorable
FROM bat_nights WHERE import_guid IS NOT NULL GROUP BY import_guid
