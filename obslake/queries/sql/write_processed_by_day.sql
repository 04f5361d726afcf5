SELECT ${six_columns}, year, month, day FROM ${flat_raw}
