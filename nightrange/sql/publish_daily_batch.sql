SELECT id FROM bat_nights
WHERE occurrence_id IS NULL AND NOT autogenerated AND sensitivity IN (1, 2) AND passes IS NOT NULL
ORDER BY id LIMIT 2000
