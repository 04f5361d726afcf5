SELECT object_key, ${six_columns} FROM ${landed_objects}
