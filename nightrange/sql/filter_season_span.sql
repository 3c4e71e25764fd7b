SELECT id, day_of_year FROM bat_nights WHERE day_of_year BETWEEN 10 - 30 AND 20 + 30
