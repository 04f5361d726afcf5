(
  -- api_responses, each poll once, with its verdict.
  SELECT DISTINCT *,
         date_trunc('hour', polled_at::TIMESTAMP) AS hour_start,
         status IS NULL OR status NOT BETWEEN 200 AND 299 OR coalesce(elapsed_ms > 10000, false) AS failed
  FROM api_responses
)
