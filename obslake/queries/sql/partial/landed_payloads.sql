-- The stamps and payloads of ingest_responses_stream.
SELECT ingested_at, text AS payload FROM ${decoded_polls} WHERE NOT failed AND payload IS NOT NULL
