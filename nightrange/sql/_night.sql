CAST(CAST(date_start AS TIMESTAMP) + CAST(pass_time AS INTERVAL) - INTERVAL 12 HOUR AS DATE)
