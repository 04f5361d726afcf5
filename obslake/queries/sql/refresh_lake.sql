SELECT ${six_columns}, year, month, day FROM ${landed_objects} WHERE reason IS NULL AND year <> ''
