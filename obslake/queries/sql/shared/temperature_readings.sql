(SELECT * FROM ${located} WHERE temperature_c BETWEEN -90 AND 60)
