SELECT id, import_guid FROM bat_passes p
WHERE NOT coalesce(processed, false) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND NOT EXISTS (
      SELECT 1 FROM bat_passes q
      WHERE q.import_guid IS NOT DISTINCT FROM p.import_guid
        AND q.created_on > TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 5 MINUTE)
