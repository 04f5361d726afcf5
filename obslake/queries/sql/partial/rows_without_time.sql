-- What stream_dedupe_to_warehouse sets aside.
SELECT * FROM processed_observations WHERE ${readable_instant} IS NULL
