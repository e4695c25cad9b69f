-- Stored tokens of the per-event matches endpoints.
SELECT endpoint, etag FROM etags WHERE endpoint LIKE '/event/%/matches'
