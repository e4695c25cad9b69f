-- Ranking labels per event from its newest non-null rankings response.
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
SELECT param AS event_key, doc.extra_stats_info AS extra_stats_info, doc.sort_order_info AS sort_order_info
FROM (SELECT *, row_number() OVER (PARTITION BY param ORDER BY fetched_at DESC, endpoint DESC) AS rn
      FROM parsed WHERE doc IS NOT NULL)
WHERE rn = 1
