-- Qualification standings of valid, non-band teams, newest response per key.
WITH ok AS (
    SELECT DISTINCT endpoint, fetched_at, body,
           regexp_extract(endpoint, '^/event/([^/]+)/rankings$', 1) AS param
    FROM responses
    WHERE status = 200 AND regexp_full_match(endpoint, '/event/[^/]+/rankings')
), parsed AS (
    SELECT endpoint, fetched_at, param,
           json_transform(body, '{"rankings":[{"team_key":"VARCHAR","rank":"INTEGER",
               "matches_played":"INTEGER","dq":"INTEGER","qual_average":"DOUBLE",
               "record":{"wins":"INTEGER","losses":"INTEGER","ties":"INTEGER"},
               "extra_stats":["DOUBLE"],"sort_orders":["DOUBLE"]}],
             "extra_stats_info":[{"name":"VARCHAR","precision":"INTEGER"}],
             "sort_order_info":[{"name":"VARCHAR","precision":"INTEGER"}]}') AS doc
    FROM ok WHERE json_valid(body) AND json_type(body) IN ('OBJECT', 'NULL')
), standings AS (
    SELECT endpoint, fetched_at, param, unnest(range(len(doc.rankings))) AS pos,
           unnest(doc.rankings) AS e
    FROM parsed WHERE doc IS NOT NULL AND doc.rankings IS NOT NULL
)
SELECT param AS event_key, e.team_key AS team_key, e.rank AS rank,
       e.matches_played AS matches_played, e.record.wins AS wins, e.record.losses AS losses,
       e.record.ties AS ties, e.dq AS dq, e.qual_average AS qual_average,
       e.extra_stats AS extra_stats, e.sort_orders AS sort_orders
FROM (SELECT *, row_number() OVER (PARTITION BY param, e.team_key ORDER BY fetched_at DESC, endpoint DESC, pos DESC) AS rn
      FROM standings
      WHERE e.team_key IS NOT NULL AND regexp_full_match(e.team_key, 'frc[0-9]+')
        AND TRY_CAST(substr(e.team_key, 4) AS INTEGER) IS NOT NULL
        AND TRY_CAST(substr(e.team_key, 4) AS INTEGER) NOT BETWEEN 9970 AND 9999)
WHERE rn = 1
