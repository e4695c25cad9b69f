-- One row per pick with its 1-based position.
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, body,
           regexp_extract(endpoint, '^/event/([^/]+)/alliances$', 1) AS param
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/event/[^/]+/alliances')
), parsed AS (
    SELECT endpoint, fetched_at, param,
           json_transform(body, '[{"name":"VARCHAR","picks":["VARCHAR"],
             "backup":{"in":"VARCHAR","out":"VARCHAR"},
             "status":{"playoff_average":"DOUBLE","playoff_type":"INTEGER","status":"VARCHAR",
                       "level":"VARCHAR",
                       "record":{"wins":"INTEGER","losses":"INTEGER","ties":"INTEGER"},
                       "current_level_record":{"wins":"INTEGER","losses":"INTEGER","ties":"INTEGER"},
                       "advanced_to_round_robin_finals":"BOOLEAN","double_elim_round":"VARCHAR",
                       "round_robin_rank":"INTEGER"}}]') AS doc
    FROM ok WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'NULL')
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                   lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
), elements AS (
    SELECT endpoint, fetched_at, param, unnest(range(len(doc))) AS pos, unnest(doc) AS e
    FROM parsed WHERE doc IS NOT NULL
), named AS (
    SELECT *, coalesce(e.name, 'Alliance ' || CAST(pos + 1 AS VARCHAR)) AS name FROM elements
), picks AS (
    SELECT endpoint, fetched_at, param, pos, name,
           unnest(range(1, len(e.picks) + 1)) AS pick_order, unnest(e.picks) AS team_key
    FROM named WHERE e.picks IS NOT NULL
)
SELECT endpoint, fetched_at, CAST(pos AS INTEGER) AS pos, CAST(pick_order AS INTEGER) AS pick_order, team_key FROM picks
