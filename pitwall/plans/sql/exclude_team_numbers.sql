-- Shared prefix: elements of the usable team-page responses.
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, etag, body,
           regexp_extract(endpoint, '^/teams/([^/]+)$', 1) AS param
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/teams/[^/]+')
), parsed AS (
    SELECT endpoint, fetched_at, param,
           json_transform(body, '[{"key":"VARCHAR","team_number":"INTEGER","nickname":"VARCHAR",
             "name":"VARCHAR","school_name":"VARCHAR","city":"VARCHAR","state_prov":"VARCHAR",
             "country":"VARCHAR","postal_code":"VARCHAR","website":"VARCHAR",
             "rookie_year":"INTEGER"}]') AS doc
    FROM ok WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'NULL')
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                   lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
), elements AS (
    SELECT endpoint, fetched_at, param, unnest(range(len(doc))) AS pos, unnest(doc) AS e
    FROM parsed WHERE doc IS NOT NULL
), kept AS (
    SELECT * FROM elements
    WHERE e.team_number IS NOT NULL AND e.team_number NOT BETWEEN 9970 AND 9999
)
-- Team-page elements kept after the band exclusion.
SELECT endpoint, fetched_at, CAST(pos AS INTEGER) AS pos, e.team_number AS team_number FROM kept
