-- Shared prefix: elements of the usable roster responses.
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, etag, body,
           regexp_extract(endpoint, '^/event/([^/]+)/teams/keys$', 1) AS param
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/event/[^/]+/teams/keys')
), parsed AS (
    SELECT endpoint, fetched_at, param, json_transform(body, '["VARCHAR"]') AS doc
    FROM ok WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'NULL')
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                   lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
), elements AS (
    SELECT endpoint, fetched_at, param, unnest(range(len(doc))) AS pos, unnest(doc) AS team_key
    FROM parsed WHERE doc IS NOT NULL
), kept AS (
    SELECT * FROM elements
    WHERE team_key IS NOT NULL AND regexp_full_match(team_key, 'frc[0-9]+')
      AND TRY_CAST(substr(team_key, 4) AS INTEGER) IS NOT NULL
      AND TRY_CAST(substr(team_key, 4) AS INTEGER) NOT BETWEEN 9970 AND 9999
)
-- Roster elements with valid, non-band team keys.
SELECT endpoint, fetched_at, CAST(pos AS INTEGER) AS pos, team_key FROM kept
