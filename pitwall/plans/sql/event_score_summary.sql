-- Score statistics of played sides per event and competition level.
WITH sides AS (
    SELECT m.event_key, m.comp_level, a.score
    FROM match_alliances a JOIN matches m ON m.key = a.match_key WHERE a.score <> -1
), per AS (
    SELECT match_key,
           max(score) FILTER (WHERE alliance_color = 'red') AS red,
           max(score) FILTER (WHERE alliance_color = 'blue') AS blue
    FROM match_alliances GROUP BY match_key
), ties AS (
    SELECT m.event_key, m.comp_level, count(*) AS n_ties
    FROM per p JOIN matches m ON m.key = p.match_key
    WHERE p.red IS NOT NULL AND p.blue IS NOT NULL AND p.red <> -1 AND p.blue <> -1
      AND m.winning_alliance = ''
    GROUP BY ALL
)
SELECT s.event_key, s.comp_level, CAST(count(*) AS BIGINT) AS n_sides,
       avg(s.score) AS avg_score, max(s.score) AS max_score,
       CAST(coalesce(any_value(t.n_ties), 0) AS BIGINT) AS n_ties
FROM sides s LEFT JOIN ties t USING (event_key, comp_level)
GROUP BY s.event_key, s.comp_level
