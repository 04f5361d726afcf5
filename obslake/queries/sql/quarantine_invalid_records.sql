SELECT object_key, reason, body FROM ${landed_objects} WHERE reason IS NOT NULL
