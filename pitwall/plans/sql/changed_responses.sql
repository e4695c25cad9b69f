-- Status-200 responses whose token differs from the latest token fetched strictly before
-- for the endpoint (or the stored one when there is none).
WITH ok AS (SELECT DISTINCT * FROM responses WHERE status = 200),
prev AS (
    SELECT *, last_value(etag IGNORE NULLS) OVER (
                  PARTITION BY endpoint ORDER BY fetched_at
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_etag
    FROM ok
)
SELECT p.endpoint, p.status, p.etag, p.body, p.fetched_at, p.landed_at
FROM prev p LEFT JOIN etags s ON s.endpoint = p.endpoint
WHERE p.etag IS NULL
   OR coalesce(p.prev_etag, s.etag) IS NULL
   OR p.etag <> coalesce(p.prev_etag, s.etag)
