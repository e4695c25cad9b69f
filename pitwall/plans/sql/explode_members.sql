-- Shared prefix: elements of the usable match responses (status 200, valid JSON array or null).
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, etag, body,
           regexp_extract(endpoint, '^/event/([^/]+)/matches$', 1) AS param
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/event/[^/]+/matches')
), parsed AS (
    SELECT endpoint, fetched_at, param,
           json_transform(body, '[{"key":"VARCHAR","comp_level":"VARCHAR","set_number":"INTEGER",
             "match_number":"INTEGER",
             "alliances":{"red":{"score":"INTEGER","team_keys":["VARCHAR"],
                                 "surrogate_team_keys":["VARCHAR"],"dq_team_keys":["VARCHAR"]},
                          "blue":{"score":"INTEGER","team_keys":["VARCHAR"],
                                  "surrogate_team_keys":["VARCHAR"],"dq_team_keys":["VARCHAR"]}},
             "winning_alliance":"VARCHAR","event_key":"VARCHAR","time":"BIGINT",
             "actual_time":"BIGINT","predicted_time":"BIGINT","post_result_time":"BIGINT",
             "score_breakdown":"JSON"}]') AS doc
    FROM ok
    WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'NULL')
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                   lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
), elements AS (
    SELECT endpoint, fetched_at, param, unnest(range(len(doc))) AS pos, unnest(doc) AS e
    FROM parsed WHERE doc IS NOT NULL
), sides AS (
    SELECT endpoint, fetched_at, param, pos, e, 'red' AS alliance_color, 0 AS side_no,
           e.alliances.red AS side FROM elements
    UNION ALL
    SELECT endpoint, fetched_at, param, pos, e, 'blue', 1, e.alliances.blue FROM elements
), members AS (
    SELECT endpoint, fetched_at, param, pos, e.key AS match_key, alliance_color, side_no, side,
           unnest(range(len(side.team_keys))) AS slot, unnest(side.team_keys) AS team_key
    FROM sides WHERE side.team_keys IS NOT NULL
), slots AS (
    SELECT *, coalesce(list_contains(side.surrogate_team_keys, team_key), false) AS is_surrogate,
           coalesce(list_contains(side.dq_team_keys, team_key), false) AS is_dq
    FROM members
    WHERE team_key IS NOT NULL AND regexp_full_match(team_key, 'frc[0-9]+')
      AND TRY_CAST(substr(team_key, 4) AS INTEGER) IS NOT NULL
      AND TRY_CAST(substr(team_key, 4) AS INTEGER) NOT BETWEEN 9970 AND 9999
), newest_slots AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_key, alliance_color, team_key
                                     ORDER BY fetched_at DESC, endpoint DESC, pos DESC,
                                              side_no DESC, slot DESC) AS rn
        FROM slots) WHERE rn = 1
)
-- One row per listed team key of each side, nulls kept.
SELECT endpoint, fetched_at, CAST(pos AS INTEGER) AS pos, alliance_color,
       CAST(slot AS INTEGER) AS slot, team_key
FROM members
