SELECT id, temperature_c, wind_speed_mph FROM bat_nights
WHERE temperature_c BETWEEN 8 AND 16 AND wind_speed_mph BETWEEN -2 AND 7
