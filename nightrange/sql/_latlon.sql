regexp_replace(CAST(CAST(abs(lat) AS DECIMAL(24,8)) AS VARCHAR), '\.?0+$', '')
    || CASE WHEN lat >= 0 THEN 'N' ELSE 'S' END || ' '
    || regexp_replace(CAST(CAST(abs(lon) AS DECIMAL(24,8)) AS VARCHAR), '\.?0+$', '')
    || CASE WHEN lon >= 0 THEN 'E' ELSE 'W' END
