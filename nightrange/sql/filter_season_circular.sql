SELECT id, day_of_year FROM bat_nights WHERE day_of_year <= 40 OR day_of_year >= 345
