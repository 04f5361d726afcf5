SELECT source, ${six_columns} FROM ${flat_raw} WHERE year = '2026' AND month = '01' AND day = '09'
